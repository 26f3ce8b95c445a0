"""Default templates for the license scanner: license names and their published notices."""

# Maps license name phrases to labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
    Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program
    is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
    of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_ENDORSEMENT_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

# Maps standard license grants, file headers and common one-line statements to labels.
LICENSE_NOTICES = {
    """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    """: "apache-2.0",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
    """: "mit",
    _BSD_CONDITIONS: "bsd-2-clause",
    _BSD_CONDITIONS + _BSD_ENDORSEMENT_CLAUSE: "bsd-3-clause",
    """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
    """: "isc",
    _GNU_NOTICE.format(name="GNU General Public License"): "gpl",
    _GNU_NOTICE.format(name="GNU Lesser General Public License"): "lgpl",
    _GNU_NOTICE.format(name="GNU Affero General Public License"): "agpl",
    "under the GNU General Public License, version 2": "gpl-2.0",
    "under the GNU General Public License, version 3": "gpl-3.0",
    """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
    """: "mpl-2.0",
    """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
    """: "unlicense",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "under CC BY-NC": "cc-by-nc",
    "under CC BY-ND": "cc-by-nd",
    "under CC BY-SA": "cc-by-sa",
    "All rights reserved": "all-rights-reserved",
}
