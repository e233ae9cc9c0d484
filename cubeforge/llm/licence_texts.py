"""Texts of the common public licences, and the notices by which documents name them.

Long texts are files in ``licence_files``, named by the licence's identifier.
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

# Terms of the licences, by their common identifiers.
_AS_IS_BSD = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

LICENCES = {
    "MIT": """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": "BSD 2-Clause License\n" + _BSD + _AS_IS_BSD,
    "BSD-3-Clause": "BSD 3-Clause License\n" + _BSD + """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission.
""" + _AS_IS_BSD,
}

# What notices call a licence, besides its identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0",
                   'Apache License, Version 2.0 (the "License")'),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "Artistic-1.0-Perl": ("Artistic License",),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
}
_GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
for _short, (_kind, _versions) in _GNU.items():
    for _v in _versions:
        _numbers = (_v,) if "." in _v else (_v, f"{_v}.0")
        NAMES[f"{_short}-{_numbers[-1]}"] = tuple(
            form.format(n) for n in _numbers for form in (
                f"GNU {_kind} Public License, version {{}}", f"GNU {_kind} Public License v{{}}", f"GNU {_kind} Public License {{}}",
                f"GNU {_short} v{{}}", f"GNU {_short} version {{}}", f"{_short}v{{}}", f"{_short} v{{}}", f"{_short} {{}}",
                f"{_short} version {{}}",
            )
        )
NAMES["LGPL-2.0"] = ("GNU Library General Public License, version 2", "GNU Library General Public License v2")
for _v in ("1.2", "1.3"):
    NAMES[f"GFDL-{_v}"] = (f"GNU Free Documentation License, version {_v}", f"GNU Free Documentation License {_v}", f"GFDL {_v}")
_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for (_short, _kind), _v in product(_TERMS.items(), ("2.0", "2.5", "3.0", "4.0")):
    _reach = "International" if _v == "4.0" else "Unported"
    NAMES[f"CC-{_short}-{_v}"] = (
        f"CC {_short} {_v}", f"Creative Commons {_short} {_v}", f"Creative Commons {_kind} {_v}",
        f"Creative Commons {_kind} {_v} {_reach}",
    )

_SUBJECTS = ("", *(f"{thing} is " for thing in (
    "this work", "this project", "this software", "this program", "this library", "this file", "this code", "this document",
    "this article", "this page", "this content", "this repository",
)))
_VERBS = ("licensed under", "released under", "distributed under", "published under", "available under")


def notices() -> list[tuple[str, str]]:
    """``(licence, notice)``: the usual one-line statements of each licence."""
    found = []
    for licence, names in NAMES.items():
        forms = {name for known in (licence, *names) for name in (known, known if "icense" in known else f"{known} License")}
        found += [
            (licence, f"{subject}{verb} {article}{name}")
            for subject, verb, article, name in product(_SUBJECTS, _VERBS, ("", "the ", "a ", "the terms of the "), sorted(forms))
        ]
        found += [(licence, f"{label}: {name}") for label in ("License", "SPDX-License-Identifier") for name in sorted(forms)]
        if "GPL" in licence or "GFDL" in licence:
            found += [(licence, f"SPDX-License-Identifier: {licence}-{which}") for which in ("only", "or-later")]
    return found


def full_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` with and without the title, and with and without the
    advice on applying the licence that follows the terms of some."""
    found = [(licence, part) for licence, text in LICENCES.items() for part in (text, text.split("\n", 1)[1])]
    for path in sorted((Path(__file__).parent / "licence_files").glob("*.txt")):
        text = path.read_text(encoding="utf-8").strip()
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)\s", text)[0]
        bare = re.sub(r"\s*END OF TERMS AND CONDITIONS$", "", terms)
        for part in dict.fromkeys((text, terms, bare)):
            found += [(path.stem, part), (path.stem, re.split(r"\n\s*\n", part, maxsplit=1)[1])]
    return found
