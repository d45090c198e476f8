"""Licence notice text used to build the classifier's training examples and templates."""

from __future__ import annotations

from collections.abc import Iterator

UNKNOWN = "unknown"

# Common names and identifiers for each licence family.
LICENSE_NAMES = {
    "agpl": (
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "bsd": ("the BSD License", "BSD-3-Clause", "BSD-2-Clause", "a BSD-style license"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC-BY",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC-BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "CC-BY-ND",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "CC-BY-SA",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv2",
        "GPLv3",
    ),
    "isc": ("the ISC License", "ISC"),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "mit": ("the MIT License", "the MIT licence", "MIT", "an MIT-style license"),
    "mpl": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "CC0",
        "the Unlicense",
        "the Creative Commons Zero waiver",
    ),
    UNKNOWN: (
        "a custom license",
        "the Acme Public License",
        "a separate agreement",
        "the license in the LICENSE file",
    ),
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Standard clauses from licence texts and headers, plus negative examples under UNKNOWN.
CLAUSES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    UNKNOWN: (
        "She renewed her driving license last week.",
        "The restaurant is licensed to sell wine under local law.",
        "He studied physics at MIT and later taught there.",
        "Er kommt mit dem Zug und bringt die Kinder mit.",
        "The Apache helicopter landed near the camp.",
        "The gnu is an antelope of the African plains.",
        "The museum is open to the general public free of charge.",
        "All seats in the front row are reserved.",
        "Human rights are protected by the constitution.",
        "The prisoner was released under supervision.",
        "Version 2.0 of the software is available now.",
        "The House of Commons debated the creative industries.",
        "Copyright 2020 the authors.",
        "This work is about the terms of trade.",
        "Please cc me by Friday.",
        "The weather was mild and the roads were clear.",
    ),
}


def notices() -> Iterator[tuple[str, str]]:
    """Yield (family, text) for every combination of licence name and grant template, then for every clause."""
    yield from (
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    )
    yield from (
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    )
