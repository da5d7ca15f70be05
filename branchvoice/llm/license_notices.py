"""Common license notice templates, as (SPDX identifier, wording, required words that distinguish similar licenses)."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice. If ``wording`` is an excerpt, ``whole`` is the full text, and coverage is relative to it."""

    license: str
    wording: str
    required: str
    whole: str = ""


# The openings of the standard headers and texts that the licenses themselves prescribe.
STANDARD_TEXTS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache 2.0",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        "",
    ),
    (
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"),
)

# The GNU licenses, as (identifier, qualifier before "General Public License", version).
GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the "
    "Free Software Foundation, either version {} of the License"
)

# The license bodies that follow the openings above.
APACHE_BODY = (
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
    'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations under "
    "the License."
)
MIT_BODY = (
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
ISC_BODY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
MPL_BODY = "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
UNLICENSE_BODY = (
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
    "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions "
    "that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in "
    "the software to the public domain. We make this dedication for the benefit of the public at large and to the "
    "detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in "
    'perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS '
    'IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
    "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, "
    "please refer to <https://unlicense.org/>"
)
BSD_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
GNU_BODY = (
    "or (at your option) any later version. This program is distributed in the hope that it will be useful, but "
    "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
    "See the GNU {0} General Public License for more details. You should have received a copy of the GNU {0} General "
    "Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
)
LICENSE_BODIES = {
    "Apache-2.0": APACHE_BODY,
    "MIT": MIT_BODY,
    "ISC": ISC_BODY,
    "MPL-2.0": MPL_BODY,
    "Unlicense": UNLICENSE_BODY,
}

# The short and long names of the Creative Commons licenses, and the versions in use.
CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# License names as they appear after phrases such as "licensed under" or "released under".
LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("MPL-2.0", "the Mozilla Public License 2.0", "Mozilla 2.0"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (
            spdx_id,
            f"the GNU {variant} General Public License, version {version}",
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in GNU_LICENSES
    ),
    *(
        (f"CC-{short_name}-{version}", f"{title} {version}", f"{title} {version}")
        for short_name, long_name in CREATIVE_COMMONS_LICENSES.items()
        for title in (f"CC {short_name}", f"Creative Commons {long_name}")
        for version in CREATIVE_COMMONS_VERSIONS
    ),
)


def _build_standard_notices(spdx_id: str, opening: str, required: str) -> list[Notice]:
    """Build notices for the full text that starts with ``opening``, and for excerpts that also appear on their own."""
    if spdx_id == "LicenseRef-BSD":
        bsd2, bsd3 = (
            f"{opening}: {BSD_CONDITIONS} {clause} {BSD_DISCLAIMER}"
            for clause in ("", BSD_ENDORSEMENT)
        )
        variants = [
            Notice("BSD-2-Clause", bsd2, ""),
            Notice("BSD-3-Clause", bsd3, "endorse"),
        ]
        return [*variants, Notice(spdx_id, opening, required, bsd2)]
    if spdx_id not in LICENSE_BODIES:
        return [Notice(spdx_id, opening, required)]
    body = LICENSE_BODIES[spdx_id]
    full_text = f"{opening} {LICENSE_BODIES[spdx_id]}"
    return [
        Notice(spdx_id, full_text, required),
        Notice(spdx_id, opening, required, full_text),
        Notice(spdx_id, body, "", full_text),
    ]


def _build_gnu_notices() -> list[Notice]:
    """Build notices for full GNU headers, openings and bodies. A body has no version, so it only gives the family."""
    notices, bodies = [], {}
    for spdx_id, variant, version in GNU_LICENSES:
        opening = GNU_HEADER.format(variant, version)
        body = GNU_BODY.format(variant)
        required = f"GNU {variant} {version}"
        full_text = f"This program is free software: {opening}, {body}"
        notices += [
            Notice(spdx_id, full_text, required),
            Notice(spdx_id, opening, required, full_text),
        ]
        bodies[variant] = Notice(
            f"LicenseRef-{spdx_id.partition('-')[0]}", body, f"GNU {variant}", full_text
        )
    return [*notices, *bodies.values()]


TEXT_NOTICES = (
    *(notice for text in STANDARD_TEXTS for notice in _build_standard_notices(*text)),
    *_build_gnu_notices(),
    *(
        (spdx_id, f"under {title}", required)
        for spdx_id, title, required in LICENSE_NAMES
    ),
)

# One-line SPDX tags used in source files, for every license above that has an official identifier.
SPDX_IDENTIFIERS = sorted(
    {spdx_id for spdx_id, *_ in TEXT_NOTICES if not spdx_id.startswith("LicenseRef-")}
)
SPDX_TAGS = tuple(
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
    for spdx_id in SPDX_IDENTIFIERS
)

NOTICES = tuple(Notice(*notice) for notice in (*TEXT_NOTICES, *SPDX_TAGS))
