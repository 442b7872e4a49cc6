"""Default catalogue of licence texts and notices by SPDX identifier. Any table with the same schema can replace it."""

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Full published texts of short licences.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

# Standard file header notices that reference long licences.
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# SPDX identifier -> (family, aliases, licence texts or notices).
_LICENCES = {
    "0BSD": ("permissive", ["BSD Zero Clause License"], [_ISC.format(condition="")]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0"],
        [_APACHE_NOTICE],
    ),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License"], [_BSD.format(clause="")]),
    "BSD-3-Clause": (
        "permissive",
        ["BSD 3-Clause License"],
        [_BSD.format(clause=_BSD_THIRD_CLAUSE)],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
        [],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
        [],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
        [],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
        [],
    ),
    "CC0-1.0": ("permissive", ["CC0 1.0 Universal"], []),
    "GPL-2.0-only": (
        "copyleft",
        ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
        [],
    ),
    "GPL-2.0-or-later": ("copyleft", [], [_GPL_NOTICE.format(version=2)]),
    "GPL-3.0-only": (
        "copyleft",
        ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
        [],
    ),
    "GPL-3.0-or-later": ("copyleft", [], [_GPL_NOTICE.format(version=3)]),
    "ISC": ("permissive", ["ISC License"], [_ISC.format(condition=_ISC_CONDITION)]),
    "LicenseRef-All-Rights-Reserved": ("restricted", [], ["All rights reserved."]),
    "MIT": ("permissive", ["MIT License", "MIT License (MIT)"], [_MIT]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, version 2.0"], [_MPL_NOTICE]),
}

# Full-text files for long licences. A GPL text does not say whether later versions apply, so both ids share a file.
_LICENCE_FILES = {
    "Apache-2.0": "Apache-2.0.txt",
    "CC-BY-SA-4.0": "CC-BY-SA-4.0.txt",
    "CC0-1.0": "CC0-1.0.txt",
    "GPL-2.0-only": "GPL-2.0.txt",
    "GPL-2.0-or-later": "GPL-2.0.txt",
    "GPL-3.0-only": "GPL-3.0.txt",
    "GPL-3.0-or-later": "GPL-3.0.txt",
    "MPL-2.0": "MPL-2.0.txt",
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "a")


def _load_full_texts(spdx_id: str) -> list[str]:
    """Load a long licence's full text, plus variants without the "how to apply" appendix, which copies often omit."""
    if spdx_id not in _LICENCE_FILES:
        return []
    text = (
        files("tallymill.llm") / "licence_files" / _LICENCE_FILES[spdx_id]
    ).read_text("utf-8")
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    return [text, terms + end_marker, terms] if end_marker else [text]


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (licence, family, text) for titled and untitled texts, full licence files and common one-line notices."""
    for spdx_id, (family, aliases, bodies) in _LICENCES.items():
        titles = [
            "",
            *(f"{article} {name}" for name in aliases for article in ("", "The")),
        ]
        texts = [
            f"{title}\n\n{body}" for body in bodies for title in titles
        ] + _load_full_texts(spdx_id)
        texts += [
            f"{subject} {verb} under {article} {name}"
            for subject in _SUBJECTS
            for verb in _VERBS
            for article in _ARTICLES
            for name in (spdx_id, *aliases)
        ]
        yield from (
            (spdx_id, family, text)
            for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
        )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``known_texts`` as a DataFrame."""
    columns = dict(
        zip(
            ("licence", "family", "text"), zip(*known_texts(), strict=True), strict=True
        )
    )
    return spark.createDataFrame(pa.table(columns))
