"""Reference texts of licences and standard notices, keyed by SPDX identifier.

Long licences are stored in ``long_licences``, one per file. Additional licences can be loaded from
a directory; see ``licences.read_licence_texts``.
"""

from importlib.resources import files
from itertools import product

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# (SPDX identifier, optional title lines, licence text)
_FULL_TEXT_LICENCES = (
    ("MIT", ("MIT License", "The MIT License", "The MIT License (MIT)"), _MIT),
    ("ISC", ("ISC License",), _ISC.format(condition=_ISC_CONDITION)),
    ("0BSD", ("BSD Zero Clause License",), _ISC.format(condition="")),
    ("BSD-2-Clause", ("BSD 2-Clause License",), _BSD.format(clause="")),
    ("BSD-3-Clause", ("BSD 3-Clause License",), _BSD.format(clause=_BSD_THIRD_CLAUSE)),
)

# (SPDX identifier, name, version)
_GNU_LICENCES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)


def _build_licence_names() -> dict[str, str]:
    names = {licence: titles[0] for licence, titles, _ in _FULL_TEXT_LICENCES}
    names |= {
        "Apache-2.0": "Apache License, Version 2.0",
        "MPL-2.0": "Mozilla Public License, Version 2.0",
        "CC0-1.0": "CC0 1.0",
    }
    for licence, name, version in _GNU_LICENCES:
        names[f"{licence}-only"] = f"{name}, version {version}"
        names[f"{licence}-or-later"] = f"{name}, version {version} or later"
    for terms, version in product(_CC_TERMS, _CC_VERSIONS):
        names[f"CC-{terms}-{version}"] = f"CC {terms} {version}"
    return names


def _load_long_licences() -> list[tuple[str, str]]:
    """Load each long licence, both with and without the optional "how to apply" appendix."""
    texts = []
    for file in (files("reelframe.llm") / "long_licences").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        texts += [(licence, variant) for variant in {text, terms + end_marker, terms}]
    return sorted(texts)


def get_standard_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for all built-in licences and notices."""
    texts = [
        ("Apache-2.0", _APACHE_NOTICE),
        ("Apache-2.0", _APACHE_NOTICE.split("\n\n")[0]),
        ("MPL-2.0", _MOZILLA_NOTICE),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for licence, titles, text in _FULL_TEXT_LICENCES:
        texts += [(licence, f"{title}\n{text}") for title in ("", *titles)]
    for (licence, name, version), work in product(
        _GNU_LICENCES, ("program", "library")
    ):
        notice = _GNU_NOTICE.format(work=work, name=name, version=version)
        texts.append((f"{licence}-or-later", notice))
    for licence, name in _build_licence_names().items():
        texts.append((licence, f"SPDX-License-Identifier: {licence}"))
        for prefix, article in product(_NOTICE_PREFIXES, ("", "the ")):
            texts.append((licence, f"{prefix} {article}{name}."))
    return texts + _load_long_licences()
