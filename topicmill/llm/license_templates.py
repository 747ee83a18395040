"""Templates for matching licence notices, as DataFrames with ``license`` (an SPDX identifier) and ``text`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common licence names and the sentence templates used to build one-line notices.
_CREATIVE_COMMONS_TEMPLATE = (
    "a Creative Commons Attribution{} 4.0 International License"
)
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", _CREATIVE_COMMONS_TEMPLATE.format("")],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial"),
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-NoDerivatives"),
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NonCommercial-ShareAlike"),
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS_TEMPLATE.format("-NoDerivatives"),
    ],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", _CREATIVE_COMMONS_TEMPLATE.format("-ShareAlike")],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
]

# Standard headers and grant clauses for the licences above.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
STANDARD_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": f"{_BSD_GRANT}\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
    "GPL-1.0": _GNU_HEADER.format("General", 1).replace(" of the License", ""),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_HEADER.format("Library General", 2),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Titles of licences whose full text does not contain the standard header verbatim.
_TITLES = {
    "CC0-1.0": "CC0 1.0 Universal",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
}


def common_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices, SPDX tags and standard texts for common licences."""
    templates = [
        *STANDARD_TEXTS.items(),
        *_TITLES.items(),
        *(
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id in _LICENSE_NAMES
        ),
        *(
            (spdx_id, template.format(name))
            for spdx_id, names in _LICENSE_NAMES.items()
            for name in names
            for template in _NOTICE_TEMPLATES
        ),
    ]
    identifiers, texts = (
        F.split(F.lit("\f".join(column)), "\f") for column in zip(*templates)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(identifiers, texts)))
        .toDF("license", "text")
    )


def read_templates(spark: SparkSession, directory: str) -> DataFrame:
    """Read templates from a directory of ``<identifier>.txt`` files, such as the SPDX License List texts."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")
