"""Sentences of license texts, standard headers and links, by the license they show.

Words are lower-cased and parted by single spaces, with signs left out. Signatures stand under a
keyword that each of them holds, so a text without the keyword is not searched for them. Of
signatures that start alike, the longest one that fits a text decides.
"""

SIGNATURES: dict[str, dict[str, str]] = {
    # License texts.
    "hereby granted": {
        "permission is hereby granted free of charge": "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software": "boost-1",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software": "ofl-1",
        "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files": "unicode",
        "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted": "hpnd",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted": "postgresql",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is": "0bsd",
    },
    "permission notice shall": {
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    },
    "good not evil": {"the software shall be used for good not evil": "json"},
    "source and binary forms": {
        "redistribution and use in source and binary forms": "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    },
    "redistributions": {
        "redistributions of source code must retain the above copyright notice": "bsd",
        "redistributions in binary form must reproduce the above copyright notice": "bsd",
        "redistributions of any form whatsoever must retain the following acknowledgment": "openssl",
    },
    "neither the name": {
        "neither the name of the copyright holder nor the names of its contributors": "bsd-3",
        "neither the name of the university nor the names of its contributors": "bsd-3",
    },
    "names of its contributors": {"nor the names of its contributors may be used to endorse or promote products": "bsd-3"},
    "advertising materials": {"all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-4"},
    "openssl toolkit": {"developed by the openssl project for use in the openssl toolkit": "openssl"},
    "apache software foundation": {
        "this product includes software developed by the apache software foundation": "apache",
        "licensed to the apache software foundation asf under one or more contributor license agreements": "apache-2",
    },
    "work of authorship": {"work shall mean the work of authorship whether in source or object form made available under the license": "apache-2"},
    "contributor hereby grants": {
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache-2",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable": "apache-2",
        "each contributor hereby grants recipient a non exclusive worldwide royalty free copyright license": "epl",
        "each contributor hereby grants you a world wide royalty free non exclusive license": "mpl-2",
    },
    "altered source versions": {"altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib"},
    "origin of this software": {"the origin of this software must not be misrepresented": "zlib"},
    "free and unencumbered": {"this is free and unencumbered software released into the public domain": "unlicense"},
    "what the fuck": {
        "you just do what the fuck you want to": "wtfpl",
        "do what the fuck you want to public license": "wtfpl",
    },
    "freedom to share": {
        "the licenses for most software are designed to take away your freedom to share and change it": "gpl-2",
        "the licenses for most software and other practical works are designed to take away your freedom to share and change the works": "gpl-3",
    },
    "copyleft license for": {
        "the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3",
        "the gnu affero general public license is a free copyleft license for software and other kinds of works": "agpl-3",
    },
    "additional permissions listed below": {"supplemented by the additional permissions listed below": "lgpl-3"},
    "free in the sense of freedom": {"functional and useful document free in the sense of freedom": "fdl-1"},
    "standard version": {"distribute verbatim copies of the source form of the standard version": "artistic"},
    "semblance of artistic control": {"the copyright holder maintains some semblance of artistic control": "artistic-1"},
    "accompanying program": {
        "the accompanying program is provided under the terms of this eclipse public license": "epl",
        "the accompanying program is provided under the terms of this common public license": "cpl-1",
    },
    "reserved font name": {"no modified version of the font software may use the reserved font name": "ofl-1", "with reserved font name": "ofl-1"},
    "waives": {"affirmer hereby overtly fully permanently irrevocably and unconditionally waives": "cc0-1"},
    "psf": {
        "psf is making python available to licensee on an as is basis": "python-2",
        "psf hereby grants licensee a nonexclusive royalty free world wide license": "python-2",
    },
    # Standard headers.
    "free software foundation": {
        "general public license as published by the free software foundation": "gpl",
        "gnu general public license as published by the free software foundation": "gpl",
        "gnu general public license as published by the free software foundation version 2": "gpl-2",
        "gnu general public license as published by the free software foundation version 3": "gpl-3",
        "gnu general public license as published by the free software foundation either version 1": "gpl-1",
        "gnu general public license as published by the free software foundation either version 2": "gpl-2",
        "gnu general public license as published by the free software foundation either version 3": "gpl-3",
        "gnu lesser general public license as published by the free software foundation": "lgpl",
        "gnu lesser general public license as published by the free software foundation version 3": "lgpl-3",
        "gnu lesser general public license as published by the free software foundation either version 2": "lgpl-2",
        "gnu lesser general public license as published by the free software foundation either version 3": "lgpl-3",
        "gnu library general public license as published by the free software foundation": "lgpl",
        "gnu library general public license as published by the free software foundation either version 2": "lgpl-2",
        "gnu affero general public license as published by the free software foundation": "agpl",
        "gnu affero general public license as published by the free software foundation version 3": "agpl-3",
        "gnu affero general public license as published by the free software foundation either version 3": "agpl-3",
    },
    "general public license": {
        "gnu general public license": "gpl",
        "gnu general public license version 1": "gpl-1",
        "gnu general public license version 2": "gpl-2",
        "gnu general public license v2": "gpl-2",
        "gnu general public license version 3": "gpl-3",
        "gnu general public license v3": "gpl-3",
        "gnu lesser general public license": "lgpl",
        "gnu lesser general public license version 2": "lgpl-2",
        "gnu lesser general public license v2": "lgpl-2",
        "gnu lesser general public license version 3": "lgpl-3",
        "gnu lesser general public license v3": "lgpl-3",
        "gnu library general public license": "lgpl",
        "gnu library general public license version 2": "lgpl-2",
        "gnu affero general public license": "agpl",
        "gnu affero general public license version 3": "agpl-3",
        "gnu affero general public license v3": "agpl-3",
    },
    "free documentation license": {
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license": "fdl-1",
        "gnu free documentation license": "fdl-1",
    },
    "apache license": {
        "apache license version 2 0": "apache-2",
        "apache license 2 0": "apache-2",
        "apache license v2": "apache-2",
        "apache license version 1 1": "apache-1",
        "apache license version 1 0": "apache-1",
    },
    "apache software license": {"apache software license version 1 1": "apache-1", "apache software license version 2 0": "apache-2"},
    "source code form is subject": {"this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2"},
    "mozilla public license": {
        "the contents of this file are subject to the mozilla public license version 1 1": "mpl-1",
        "mozilla public license version 1": "mpl-1",
        "mozilla public license version 2": "mpl-2",
        "mozilla public license 2 0": "mpl-2",
        "mozilla public license v 2 0": "mpl-2",
    },
    "eclipse public license": {
        "eclipse public license v1 0": "epl-1",
        "eclipse public license v 1 0": "epl-1",
        "eclipse public license version 1": "epl-1",
        "eclipse public license v2 0": "epl-2",
        "eclipse public license v 2 0": "epl-2",
        "eclipse public license 2 0": "epl-2",
        "eclipse public license version 2": "epl-2",
    },
    "common development and distribution": {"common development and distribution license": "cddl-1"},
    "european union public": {"european union public licence": "eupl-1", "european union public license": "eupl-1"},
    "common public license": {"common public license version 1 0": "cpl-1"},
    "boost software license": {"distributed under the boost software license version 1 0": "boost-1", "boost software license": "boost-1"},
    "bsd style license": {"use of this source code is governed by a bsd style license": "bsd", "bsd style license": "bsd"},
    "mit style license": {"use of this source code is governed by an mit style license": "mit", "mit style license": "mit"},
    "perl itself": {
        "you can redistribute it and or modify it under the same terms as perl itself": "perl-5",
        "under the same terms as perl itself": "perl-5",
    },
    "sil open font": {"this font software is licensed under the sil open font license version 1 1": "ofl-1"},
    "to the public domain": {
        "dedicated to the public domain": "public-domain",
        "has dedicated the work to the public domain": "cc0-1",
    },
    "into the public domain": {
        "released into the public domain": "public-domain",
        "placed into the public domain": "public-domain",
    },
    "in the public domain": {"this file is in the public domain": "public-domain", "this software is in the public domain": "public-domain"},
    "all rights reserved": {"proprietary and confidential all rights reserved": "proprietary", "all rights reserved proprietary and confidential": "proprietary"},
    "unauthorized copying": {"unauthorized copying of this file via any medium is strictly prohibited": "proprietary"},
    # Links.
    "apache org licenses": {"apache org licenses license 2 0": "apache-2", "apache org licenses license 1 1": "apache-1"},
    "opensource org licenses": {
        "opensource org licenses mit": "mit",
        "opensource org licenses isc": "isc",
        "opensource org licenses zlib": "zlib",
        "opensource org licenses bsd 2 clause": "bsd-2",
        "opensource org licenses bsd 3 clause": "bsd-3",
        "opensource org licenses apache 2 0": "apache-2",
    },
    "gnu org licenses": {
        "gnu org licenses gpl": "gpl",
        "gnu org licenses gpl 2 0": "gpl-2",
        "gnu org licenses gpl 3 0": "gpl-3",
        "gnu org licenses lgpl": "lgpl",
        "gnu org licenses lgpl 2 1": "lgpl-2",
        "gnu org licenses lgpl 3 0": "lgpl-3",
        "gnu org licenses agpl": "agpl",
        "gnu org licenses agpl 3 0": "agpl-3",
        "gnu org licenses fdl": "fdl-1",
    },
    "mozilla org mpl": {"mozilla org mpl": "mpl", "mozilla org mpl 2 0": "mpl-2"},
    "eclipse org legal": {"eclipse org legal epl v10": "epl-1", "eclipse org legal epl 2 0": "epl-2", "eclipse org legal epl v20": "epl-2"},
    "boost org license": {"boost org license 1 0": "boost-1"},
    "scripts sil org ofl": {"scripts sil org ofl": "ofl-1"},
    "unlicense org": {"unlicense org": "unlicense"},
    "creativecommons org": {
        "creativecommons org licenses by": "cc-by",
        "creativecommons org licenses by sa": "cc-by-sa",
        "creativecommons org licenses by nd": "cc-by-nd",
        "creativecommons org licenses by nc": "cc-by-nc",
        "creativecommons org licenses by nc sa": "cc-by-nc-sa",
        "creativecommons org licenses by nc nd": "cc-by-nc-nd",
        "creativecommons org publicdomain zero": "cc0-1",
        "creativecommons org publicdomain mark": "public-domain",
    },
}
