"""Reference texts for short licences and common licence notices, keyed by SPDX identifier.

Long licences, such as the full GPL, are stored only as digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

# Each licence's text and the optional titles that may precede it.
FULL_TEXTS = {
    "MIT": (_MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, ("BSD 2-Clause License",)),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        ("BSD 3-Clause License",),
    ),
    "ISC": (_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER, ("ISC License",)),
    "0BSD": (_ISC_GRANT + _ISC_DISCLAIMER, ("BSD Zero Clause License",)),
    "Zlib": (_ZLIB, ("zlib License",)),
    "Apache-2.0": (_APACHE_HEADER, ()),
    "MPL-2.0": (_MPL_HEADER, ()),
}
# Canonical digests of long licences as published. A second digest, where present, covers the text
# up to and including "END OF TERMS AND CONDITIONS", since many copies omit the appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("CC0-1.0", "2132d310533b586537ad67cc28b2334fc533ec4cf489177ae01f89954523c1de"),
    ("GFDL-1.2", "14e38fe255b8c3b46e4ef8f98d5e1b93ab1b52177615c0853879e38309be705c"),
    ("GFDL-1.3", "c956c133b63da8eb5d66d4eadf1d9bc9c7adbdb4faaa4d86fa7deb7864c519c4"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
OTHER_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}
# A one-line notice is one of these prefixes followed by a licence name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
    "SPDX-License-Identifier:",
)
OTHER_NOTICES = {
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "LicenseRef-Public-Domain": "This work is in the public domain.",
}


def iter_builtin_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every built-in licence text, header and notice variant."""
    for license_id, (text, titles) in FULL_TEXTS.items():
        yield from ((license_id, title + text) for title in ("", *titles))
    for license_id, (name, version) in GNU_LICENSES.items():
        yield f"{license_id}-or-later", _GNU_HEADER.format(name=name, version=version)
    for (license_id, name), prefix in product(_iter_license_names(), NOTICE_PREFIXES):
        for phrase in (name, f"the {name}", f"the {name} License", f"a {name} License"):
            yield license_id, f"{prefix} {phrase}"
    yield from OTHER_NOTICES.items()


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license_id in {**FULL_TEXTS, **OTHER_NAMES}:
        yield from (
            (license_id, name)
            for name in (license_id, *OTHER_NAMES.get(license_id, ()))
        )
    for license_id, (name, version) in GNU_LICENSES.items():
        short_name = license_id.partition("-")[0]
        for alias in (
            license_id,
            f"{short_name}v{version}",
            f"{name}, version {version}",
            f"{name} v{version}",
        ):
            yield license_id, alias
    for (terms, name), version in product(
        CREATIVE_COMMONS_TERMS.items(), ("3.0", "4.0")
    ):
        full_name = f"Creative Commons {name} {version}"
        for alias in (f"CC {terms} {version}", full_name, f"{full_name} International"):
            yield f"CC-{terms}-{version}", alias
