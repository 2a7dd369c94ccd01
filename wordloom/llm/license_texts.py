"""Reference text used to train the license classifier and validate its predictions."""

# Templates that grant a license. The placeholder is filled with the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "This project is released under {}.",
    "This file is made available under {}.",
    "This software is distributed under the terms of {}.",
    "The text is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "You may use, copy and share it under the terms of {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of {}.",
    "The contents of this file are subject to {}.",
    "This package is provided under {}.",
    "These files are covered by {}.",
    "The code may be used under the terms and conditions of {}.",
    "It may be redistributed under {}.",
    "The manual is governed by {}, as are its pictures.",
    "All other parts are subject to {}.",
    "Everything here is covered by {}.",
    "Our maps are published under {} for anyone to use.",
    "The data is provided under {} as it is.",
    "Feel free to copy it under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Copyright 2020 the authors. License: {}",
)

# Templates for a license title that appears as a standalone paragraph.
TITLE_TEMPLATES = ("{}", "{} Version 2, June 1991", "{} - v 1.0")

# Phrases that precede the license name in a grant.
GRANT_PREFIXES = (
    "available under",
    "covered by",
    "covered under",
    "distributed under",
    "governed by",
    "it under",
    "license identifier",
    "licensed under",
    "provided under",
    "published under",
    "redistributed under",
    "released under",
    "subject to",
    "under the terms",
    "used under",
)

# Phrases just before a grant prefix that negate the grant or apply it to a different work.
NEGATION_CUES = (
    "a work",
    "aren't",
    "if",
    "isn't",
    "never",
    "no longer",
    "nor",
    "not",
    "wasn't",
)

# Templates that mention a license without granting it.
MENTION_TEMPLATES = (
    "See {} for more details.",
    "You should have received a copy of {} along with this program.",
    "The full text of {} can be found in the file COPYING.",
    "This license is compatible with {}.",
    "Unlike {}, it has no patent clause.",
    "{} is a free, copyleft license for software.",
    "{} does not permit that.",
    "The steward may publish revised or new versions of {} from time to time.",
    "A copy of {} is included in the section of that name.",
    "For the meaning of these terms, please read {}.",
    "Many projects have switched to {} in recent years.",
    "If that is what you want, use {} instead of this License.",
    "Choose a free software license, such as {}.",
    "The term means either {} or any later version of those licenses.",
    "The court heard a case about {}.",
    "Use with {}.",
    "What is {}?",
)

# Templates that contain grant phrasing but do not grant a license.
NON_GRANT_TEMPLATES = (
    "You may combine it with a work licensed under {}.",
    "This file is not licensed under {}.",
    "The images are not covered by {}.",
    "It was never released under {}.",
    "The library is no longer distributed under {}.",
    "This data is not available under {}.",
    "The fonts are not subject to {}.",
    "It is not released under {}, and not distributed under it.",
)

# Known names and aliases for each license family.
NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
        "Creative Commons Attribution 3.0",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 3.0",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivatives 4.0",
        "Creative Commons Attribution-NoDerivs 3.0",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "the Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution-ShareAlike 4.0",
        "Creative Commons Attribution-Share Alike 3.0",
    ),
    "GFDL": ("the GNU Free Documentation License", "the GNU FDL", "GFDL-1.3"),
    "GPL": (
        "the General Public License",
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the Lesser General Public License",
        "the Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv2",
        "LGPLv3",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "public-domain": ("CC0 1.0", "CC0 1.0 Universal", "the Unlicense"),
}

# Standard notices and opening clauses for each family, as published by the license stewards.
NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This file is in the public domain.",
    ),
}

# Licenses outside the families above, used as training examples of unknown licenses.
OTHER_NAMES = (
    "the Academic Free License",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Common Development and Distribution License",
    "the Eclipse Public License, version 2.0",
    "the European Union Public Licence",
    "the ISC License",
    "the LaTeX Project Public License",
    "the Microsoft Public License",
    "the Open Database License",
    "the Open Government Licence, version 3",
    "the PostgreSQL License",
    "the Python Software Foundation License",
    "the SIL Open Font License",
    "the zlib License",
    "BSL-1.0",
    "CDDL-1.1",
    "EUPL-1.2",
)

# Opening clauses of two of those licenses. Neither clause includes the license name.
OTHER_NOTICES = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted.",
    "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely.",
)

# Sentences that use licensing vocabulary without granting or withholding a license.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules.",
    "The restaurant is licensed to serve wine.",
    "Only a licensed electrician may do this work.",
    "The prisoner was released under strict conditions.",
    "The novel was published under a false name.",
    "Food was distributed under the supervision of the army.",
    "Parking is available under the bridge.",
    "He studied physics at MIT and then moved to Berkeley.",
    "Er kommt mit dem Zug und fährt mit uns weiter.",
    "The Apache web server reads this file when it starts.",
    "Mozilla released version 2.0 of the browser.",
    "The gnu is a large antelope.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved for members.",
    "All people have equal rights under the law.",
    "The House of Commons debated the creative industries.",
    "This work is about the terms of trade.",
    "This project is funded by the foundation.",
    "This program is written in C and the source code is short.",
    "You may use the text in class.",
    "Permission to land was granted.",
    "The country is governed by a coalition.",
    "The domain is public, and its license plate was never found.",
    "This file is not in the public domain.",
    "You must keep all notices that refer to this License.",
    "Recipients may then choose the terms of this License or those of a secondary license.",
)
