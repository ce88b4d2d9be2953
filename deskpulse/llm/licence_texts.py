"""Notices that licence families are known by, and sentences that mention licences without granting one."""

NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "This software is released under the BSD License.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL, version 2.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL, version 3.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
    "apache-1": ("Licensed under the Apache Software License, Version 1.1.",),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0 Universal.",
        "This work is dedicated under the CC0 1.0 Universal Public Domain Dedication.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL, version 2.1.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "mpl-1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "The author has placed this work in the public domain.",
    ),
}

_GNU = ("", "-only", "-or-later")
_CC = ("1.0", "2.0", "2.5", "3.0", "4.0")
SPDX_TAGS = {
    "agpl": [f"AGPL-{version}{end}" for version in ("1.0", "3.0") for end in _GNU],
    "apache-1": ["Apache-1.0", "Apache-1.1"],
    "apache-2.0": ["Apache-2.0"],
    "bsd": ["0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"],
    "cc-by": [f"CC-BY{kind}-{version}" for kind in ("", "-SA") for version in _CC],
    "cc-by-nc": [f"CC-BY-NC{kind}-{version}" for kind in ("", "-SA", "-ND") for version in _CC],
    "cc-by-nd": [f"CC-BY-ND-{version}" for version in _CC],
    "cc0": ["CC0-1.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "gpl": [f"GPL-{version}{end}" for version in ("1.0", "2.0", "3.0") for end in _GNU],
    "isc": ["ISC"],
    "lgpl": [f"LGPL-{version}{end}" for version in ("2.0", "2.1", "3.0") for end in _GNU],
    "mit": ["MIT", "MIT-0"],
    "mpl-1": ["MPL-1.0", "MPL-1.1"],
    "mpl-2.0": ["MPL-2.0"],
    "public-domain": ["Unlicense"],
}

TEMPLATES = {
    family: (*texts, *[f"SPDX-License-Identifier: {tag}" for tag in SPDX_TAGS.get(family, [])]) for family, texts in NOTICES.items()
}

OTHER_SENTENCES = (
    "He showed his driving licence to the officer and drove on.",
    "The bar lost its license to sell alcohol last year.",
    "No part of the old town may be entered without written permission of the mayor.",
    "The software was released to the general public in spring.",
    "The foundation published a free version of the report in its own terms.",
    "This work is licensed under the terms agreed between the parties.",
    "Permission is granted by the city for the use of the park.",
    "You should have received a copy of the invoice along with this letter.",
    "Licensed under the terms of an agreement that is not public.",
    "Released under the title of the first song, the record sold well.",
    "You may not use this room except in the morning.",
    "The license number is printed on the back of the card, version 3.",
    "Redistribution of income is a matter of public debate.",
    "The committee met the conditions and the following list was approved.",
)
"""Made-up sentences of ordinary prose; they teach the classifier what is no licence notice."""
