"""Reference phrases and templates for the licence scan, mapped to their licence labels."""

# Phrases that determine the label on their own, and whose occurrences are counted.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Additional licence names. Like the base phrases, they must match word for word.
NOTICES = {
    "GNU General Public License, version 2": "gpl-2",
    "GNU General Public License, version 3": "gpl-3",
    "GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "GNU Lesser General Public License, version 3": "lgpl-3",
    "GNU Affero General Public License, version 3": "agpl-3",
    "Mozilla Public License, version 2": "mpl-2",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY 4.0": "cc-by",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC0 1.0": "cc0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: BSD-2-Clause": "bsd-2",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    "SPDX-License-Identifier: ISC": "isc",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "All rights reserved": "all-rights-reserved",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. See
    the GNU {name} Public License for more details.
"""

# Published texts or standard file headers of common licences. Partial matches are allowed.
TEMPLATES = {
    """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    The Software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the Software or the use or other dealings in the Software.
    """: "mit",
    """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "as is" basis, without warranties or conditions of any kind, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.
    """: "apache-2",
    """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
    The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or performance
    of this software.
    """: "isc",
    """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
    """: "mpl-2",
    """
    This is free and unencumbered software released into the public domain.
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means.
    """: "unlicense",
    _BSD_CONDITIONS + _BSD_DISCLAIMER: "bsd-2",
    _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-3",
    _GNU_HEADER.format(name="General", version="2"): "gpl-2",
    _GNU_HEADER.format(name="General", version="3"): "gpl-3",
    _GNU_HEADER.format(name="Lesser General", version="2.1"): "lgpl-2.1",
    _GNU_HEADER.format(name="Lesser General", version="3"): "lgpl-3",
    _GNU_HEADER.format(name="Affero General", version="3"): "agpl-3",
}
