"""Licence notices as projects write them; the projects and their authors are made up."""

from __future__ import annotations

import pytest

from draftlens.llm.licenses import find_licenses

NOTICES = {
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
    "# SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
    "# SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL-3.0-or-later"],
    "SPDX-License-Identifier: Apache-2.0\n": ["Apache-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "SPDX-License-Identifier: MIT-0": [],
    "Distributed under the MIT License. See LICENSE for more information.": ["MIT"],
    "Gearbox is available under the MIT license. See the LICENSE file.": ["MIT"],
    "The code is released under the Apache License 2.0.": ["Apache-2.0"],
    "## License\n\nLicensed under the Apache License, Version 2.0 (the \"License\");": ["Apache-2.0"],
    "                                 Apache License\n                           Version 2.0, January 2004\n"
    "                        http://www.apache.org/licenses/": ["Apache-2.0"],
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": ["AGPL-3.0-only"],
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the "
    "authors be held liable for any damages\narising from the use of this software.\n\nPermission is "
    "granted to anyone to use this software for any purpose,\nincluding commercial applications, and to "
    "alter it and redistribute it\nfreely, subject to the following restrictions:\n": ["Zlib"],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU "
    "General Public License as published by\nthe Free Software Foundation, either version 3 of the "
    "License, or\n(at your option) any later version.": ["GPL-3.0-or-later"],
    "Drivers are licensed under state law.": [],
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices(text):
    found = find_licenses("Gearbox\n" + text + "\nMore")
    assert [f.license for f in found] == NOTICES[text]
