"""Standard texts of common licenses and of the notices that apply them to a work."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier, if there is one."""

    license: str
    text: str


# Common names of each license, as they appear in a one-sentence notice.
_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0-or-later": ("General Public License", "2"),
    "GPL-3.0-or-later": ("General Public License", "3"),
    "LGPL-2.0-or-later": ("Library General Public License", "2"),
    "LGPL-2.1-or-later": ("Lesser General Public License", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General Public License", "3"),
    "AGPL-3.0-or-later": ("Affero General Public License", "3"),
}

# The opening heading of each long license's full text.
_HEADINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means',
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# A notice must contain one of these verbs; otherwise the license is only mentioned, not granted.
_GRANTING_VERBS = ("licensed", "released", "distributed", "available")

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD.format(endorsement="")),
    Template("BSD-3-Clause", _BSD.format(endorsement=_NO_ENDORSEMENT)),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MPL_HEADER),
    *(
        Template(spdx, _GNU_HEADER.format(work=work, name=name, version=version))
        for work in ("program", "library")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "All rights reserved."),
    *(
        Template(spdx, f"{verb.title()} under {name}.")
        for spdx, names in _NAMES.items()
        for name in names
        for verb in _GRANTING_VERBS
    ),
    *(Template(spdx, heading) for spdx, heading in _HEADINGS.items()),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in (*_NAMES, *_GNU_LICENSES, "Unlicense")
    ),
)

# Like version numbers, these words must match exactly: a difference changes or negates the license.
DECISIVE_WORDS = frozenset(
    "not no never without mit isc bsd apache mozilla gnu lesser affero cc cc0 nc nd sa "
    "library noncommercial noderivatives sharealike later spdx unlicense gpl lgpl agpl mpl".split()
).union(_GRANTING_VERBS)

# Regular expressions for keyword prefixes that occur in or near any license text.
CUES = (
    "licen[cs]",
    "copyright",
    "rights\\s+reserved",
    "permission",
    "warrant",
    "redistribut",
    "liab(le|ility)",
    "disclaim",
    "damage",
    "public\\s+domain",
    "cc[\\s-]by",
    "cc0",
)
