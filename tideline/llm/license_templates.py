"""Notice templates for each license family, plus hard negatives that resemble notices."""

from __future__ import annotations

UNKNOWN = "unknown"

# Creative Commons variants by family, mapping each abbreviation to its full name.
_CREATIVE_COMMONS = {
    "BY": {"BY": "Attribution"},
    "BY-NC": {
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    },
    "BY-ND": {"BY-ND": "Attribution-NoDerivatives"},
    "BY-SA": {"BY-SA": "Attribution-ShareAlike"},
}

# License names as they appear in notices, by family.
LICENSE_NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ],
    "BSD": [
        "the BSD License",
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "a BSD-style license",
    ],
    **{
        f"CC-{family}": [
            *[
                f"CC {variant} {version}"
                for variant in variants
                for version in ("3.0", "4.0")
            ],
            *[
                f"the Creative Commons {full_name} License"
                for full_name in variants.values()
            ],
            *[
                f"a Creative Commons {full_name} 4.0 International License"
                for full_name in variants.values()
            ],
        ]
        for family, variants in _CREATIVE_COMMONS.items()
    },
    "EPL": ["the Eclipse Public License", "the Eclipse Public License 2.0"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ],
    "ISC": ["the ISC License"],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ],
    "MIT": ["the MIT License", "an MIT-style license"],
    "MPL": [
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "the MPL 2.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "the CC0 license", "the Unlicense"],
}
GRANT_PHRASES = [
    "Governed by",
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Under",
    "Under the terms of",
]

# SPDX identifiers.
SPDX_IDENTIFIERS = {
    "AGPL": ["AGPL-3.0"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "EPL": ["EPL-2.0"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
TAG_FORMATS = ["SPDX-License-Identifier: {}", "License: {}", "is {} licensed"]

# Opening text of the licenses and their standard file headers.
_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation"
)
STANDARD_NOTICES = {
    "AGPL": [_GNU_NOTICE_TEMPLATE.format("Affero General")],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "GPL": [
        _GNU_NOTICE_TEMPLATE.format("General"),
        "GNU General Public License Version 2, June 1991",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "LGPL": [_GNU_NOTICE_TEMPLATE.format("Lesser General")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ],
}

# Negative examples: licenses outside the known families, and ordinary sentences that use license keywords.
UNKNOWN_LICENSE_NAMES = [
    "the Acme Community License",
    "a commercial license, version 2.0",
    "the Open Works Public License 4.0",
]
HARD_NEGATIVES = [
    "You need a license to drive on public roads",
    "The general public was not told",
    "She studied at MIT before the eclipse",
    "The Apache helicopter was released under a new name",
    "Mozilla released version 2.0 of its browser",
    "GNU and BSD tools are available under the same names",
    "All seats are reserved, and human rights apply to all",
    "This work is in progress, and version 3 is free of charge",
    "The House of Commons praised the creative work",
    "Send it with me in cc by 4 pm",
    "Permission was granted to any person who asked",
    "The attribution of the painting is confidential",
    "The source code of this software is in the file",
    "Register a domain for the public",
    "International terms and conditions are met",
]

TEMPLATES = (
    *[
        (family, f"{grant} {name}")
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_PHRASES
    ],
    *[
        (family, tag.format(name))
        for family, names in SPDX_IDENTIFIERS.items()
        for name in names
        for tag in TAG_FORMATS
    ],
    *[
        (family, notice)
        for family, notices in STANDARD_NOTICES.items()
        for notice in notices
    ],
    *[
        (UNKNOWN, f"{grant} {name}")
        for name in UNKNOWN_LICENSE_NAMES
        for grant in GRANT_PHRASES
    ],
    *[
        (UNKNOWN, sentence)
        for sentence in [
            *(tag.format("Acme-1.0") for tag in TAG_FORMATS),
            *HARD_NEGATIVES,
        ]
    ],
)

# Bare license names are used for training but not to confirm predictions, since prose may merely mention them.
TITLES = tuple(
    (family, name.removeprefix("the "))
    for family, names in LICENSE_NAMES.items()
    for name in names
)
