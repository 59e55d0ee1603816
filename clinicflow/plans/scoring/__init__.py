"""Models trained on the clinic's own readings: expected weight change and body segments."""

__all__ = []
