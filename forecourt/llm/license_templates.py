"""Text templates for common licences and the short notices that reference them.

Words in braces distinguish a licence from similar ones and are all required for a match.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for the licence whose SPDX ID is ``license``."""

    license: str
    text: str


_MIT = """Permission is hereby granted, {free of charge}, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software {without
restriction}, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose {with or
without fee} is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """{Redistribution} and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse or promote} products derived from this software without specific prior
written permission."""

_APACHE = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
{2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and {unencumbered} software released into the {public domain}. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
%s as published by the Free Software Foundation, either version {%s} of the License"""

# GNU licences as (SPDX ID, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "{GNU General Public License}", "2"),
    ("GPL-3.0", "{GNU General Public License}", "3"),
    ("LGPL-2.1", "{GNU Lesser General Public License}", "2.1"),
    ("LGPL-3.0", "{GNU Lesser General Public License}", "3"),
    ("AGPL-3.0", "{GNU Affero General Public License}", "3"),
)

# Creative Commons licences as (abbreviation, full name).
_CC_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")

# Licence names used in notices, as (SPDX ID, name).
_LICENSE_NAMES = (
    ("MIT", "the {MIT License}"),
    ("ISC", "the {ISC License}"),
    ("BSD-2-Clause", "the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "the {BSD 3-Clause} License"),
    ("Apache-2.0", "the {Apache} License, Version {2.0}"),
    ("MPL-2.0", "the {Mozilla} Public License, Version {2.0}"),
    ("CC0-1.0", "{CC0} 1.0 Universal"),
    *(
        (spdx_id, f"the {name}, version {{{version}}}")
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{abbreviation}-{version}", f"{{{name} {version}}}")
        for abbreviation, full_name in _CC_LICENSES
        for version in _CC_VERSIONS
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
)

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(spdx_id, _GNU_HEADER % (name, version))
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, f"Licensed under {name}")
        for spdx_id, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"{{SPDX-License-Identifier: {spdx_id}}}")
        for spdx_id in dict(_LICENSE_NAMES)
    ),
)

# Maps synonyms used in notices to the canonical form used for matching.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "v": "version",
}
