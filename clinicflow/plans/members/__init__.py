"""Member, visit, class and staff jobs, and the cross-table reference audit."""

from clinicflow.plans.members.erasure import ErasureError, erase_members

__all__ = [
    
    
     "erase_members", "ErasureError",
]
