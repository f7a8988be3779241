"""Wording of common licence notices, by licence family; one notice or sentence a line."""

NOTICES = {
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        Licensed under the Apache License, Version 2.0.
        This project is released under the Apache License 2.0.
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        SPDX-License-Identifier: Apache-2.0""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        Released under the MIT License.
        This software is licensed under the MIT License.
        SPDX-License-Identifier: MIT""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.
        Distributed under the BSD 3-Clause License.
        SPDX-License-Identifier: BSD-3-Clause""",
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        You should have received a copy of the GNU General Public License along with this program.
        This work is licensed under the GNU General Public License, version 3.
        Licensed under the GNU GPL v2 or later.
        SPDX-License-Identifier: GPL-3.0-or-later""",
    "lgpl": """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.
        You should have received a copy of the GNU Lesser General Public License along with this library.
        Licensed under the GNU Lesser General Public License, version 3.
        Licensed under the GNU LGPL v2.1 or later.
        SPDX-License-Identifier: LGPL-2.1-or-later""",
    "agpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        You should have received a copy of the GNU Affero General Public License along with this program.
        Licensed under the GNU Affero General Public License, version 3.
        Licensed under the GNU AGPL v3.
        SPDX-License-Identifier: AGPL-3.0-or-later""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        Released under the ISC License.
        This software is licensed under the ISC License.
        SPDX-License-Identifier: ISC""",
    "boost": """
        Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)
        Distributed under the Boost Software License, Version 1.0.
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software.
        SPDX-License-Identifier: BSL-1.0""",
    "zlib": """
        This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
        Released under the zlib License.
        SPDX-License-Identifier: Zlib""",
    "epl": """
        This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0.
        Licensed under the Eclipse Public License, version 2.0.
        SPDX-License-Identifier: EPL-2.0""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, you can obtain one at the Mozilla website.
        Licensed under the Mozilla Public License 2.0.
        SPDX-License-Identifier: MPL-2.0""",
    "creative-commons": """
        This work is licensed under a Creative Commons Attribution 4.0 International License.
        Except where otherwise noted, content on this site is licensed under a Creative Commons Attribution-ShareAlike license.
        Licensed under CC BY 4.0.
        Licensed under CC BY-SA 4.0.
        Licensed under CC BY-NC 4.0.
        Text is available under the Creative Commons Attribution-NonCommercial license.""",
    "public-domain": """
        This is free and unencumbered software released into the public domain.
        To the extent possible under law, the author has waived all copyright and related rights to this work.
        This work is dedicated to the public domain under CC0 1.0 Universal.""",
    "all-rights-reserved": """
        All rights reserved.
        Copyright, all rights reserved. No part of this publication may be reproduced without prior written permission.
        Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.""",
}
