"""Built-in licence definitions, keyed by SPDX identifier, for detection without a user-supplied catalogue."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE_TEMPLATE = """This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# Full text of the short licences.
_LICENCE_TEXTS = {
    "MIT": _MIT_TEXT,
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
}

# Digests and passage patterns of the long licences, precomputed from their published text by `licences.build_catalogue`.
PUBLISHED_DIGESTS = {
    "Apache-2.0": "6fad973ed558618897b0d3ec66f243938e31262447bffef8d4ef27b18277c336",
    "CC0-1.0": "114f8308b0a53c2ceb182c64937890ca3a82e11d1b776feefb7357220a1e7430",
    "GFDL-1.3": "55f86834bb20e8927830c07761e42e884790455cf44e2fcb63a52d21fe5b3101",
    "GPL-2.0": "0d45e62e0f9935823d1b779bdba701cba7b867988df224c45e814a8a7daa53b4",
    "GPL-3.0": "374ee787faaeb5a360e6b99a5dc78889fa7960ed17f6c0e780cb2d76b7629fc8",
    "LGPL-2.1": "85b4b8432662cfadccb354a743122dbdd8be256a0a3f66f7f3038bec17a12c46",
    "LGPL-3.0": "06415989195353c00ea68df86bcaa947fed6e4d95beb4f518cba49be7d7b0a15",
    "MPL-2.0": "5bab12f7e56bb4d18b744621a8a2204b62f9e5c5485ee313a30a5cd833b5576b",
}
PUBLISHED_PATTERNS = {
    "Apache-2.0": "apachelicens.{8148}erthelicense",
    "CC0-1.0": "creativecomm.{5529}useofthework",
    "GFDL-1.3": "gnufreedocum.{17781}freesoftware",
    "GPL-2.0": "gnugeneralpu.{13851}fthislicense",
    "GPL-3.0": "gnugeneralpu.{27055}ynotlgplhtml",
    "LGPL-2.1": "gnulessergen.{20364}lthereistoit",
    "LGPL-3.0": "gnulessergen.{5566}orthelibrary",
    "MPL-2.0": "mozilapublic.{11611}iclicensev20",
}

# GNU licence names and versions, and Creative Commons licence elements.
_GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Fragments that are combined with a licence name to generate one-sentence notices.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Content is",
    "Text is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_PREPOSITIONS = ("under", "under the", "under the terms of the")
_NOTICE_LABELS = ("License:", "SPDX-License-Identifier:")


def _build_licence_aliases() -> dict[str, list[str]]:
    """Map each SPDX identifier to the licence's alternative names."""
    aliases = {licence: [] for licence in _LICENCE_TEXTS}
    aliases["Apache-2.0"] = ["Apache License 2.0", "Apache License, Version 2.0"]
    aliases["MPL-2.0"] = [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    aliases["CC0-1.0"] = ["CC0", "CC0 1.0 Universal"]
    for family, (name, versions) in _GNU_LICENCES.items():
        for version in versions:
            spellings = product(
                (name, family, f"GNU {family}"), (version, version.removesuffix(".0"))
            )
            aliases[f"{family}-{version}"] = [
                f"{title}, version {number}" for title, number in spellings
            ]
            aliases[f"{family}-{version}"] += [
                f"{family}-{version}-only",
                f"{family}-{version}-or-later",
            ]
    for variant, (version, scope) in product(
        _CC_VARIANTS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        name = f"Creative Commons {'-'.join(_CC_ELEMENTS[element] for element in variant.split('-'))} {version}"
        aliases[f"CC-{variant}-{version}"] = [name, f"{name} {scope}"]
    return aliases


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (licence, text) pairs for full licence texts, standard headers and one-sentence notices."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, body in _LICENCE_TEXTS.items():
        for title in (
            "",
            f"{licence} License",
            f"The {licence} License",
            f"The {licence} License ({licence})",
        ):
            yield licence, f"{title}\n{body}"

    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MOZILLA_NOTICE
    for family, (name, versions) in _GNU_LICENCES.items():
        for subject, version in product(("program", "library"), versions):
            notice = _GNU_NOTICE_TEMPLATE.format(
                subject=subject, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}", notice

    prefixes = [
        *map(" ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_PREPOSITIONS)),
        *_NOTICE_LABELS,
    ]
    for licence, names in _build_licence_aliases().items():
        names = [licence, *dict.fromkeys(names)]
        names += [f"{name} License" for name in names if "License" not in name]
        yield from (
            (licence, f"{prefix} {name}") for prefix, name in product(prefixes, names)
        )
