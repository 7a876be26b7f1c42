"""Standard licence notice text and templates, grouped by licence family."""

# Phrases that introduce a licence name in a notice.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "Distributed under the terms of the {}",
    "Text is available under the {}",
    "Use of this source code is governed by the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

LICENCE_NAMES = {
    "MIT": ("MIT", "MIT License", "Expat License"),
    "Apache": (
        "Apache-2.0",
        "Apache License 2.0",
        "Apache License, Version 2.0",
        "Apache Software License",
    ),
    "BSD": (
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD License",
        "3-clause BSD License",
        "BSD-style license",
    ),
    "ISC": ("ISC", "ISC License"),
    "MPL": ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"),
    "GPL": (
        "GPL-2.0",
        "GPL-3.0-or-later",
        "GPLv3",
        "GNU GPL",
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
    ),
    "LGPL": (
        "LGPL-2.1",
        "LGPL-3.0",
        "GNU LGPL",
        "GNU Lesser General Public License, version 3",
    ),
    "AGPL": (
        "AGPL-3.0",
        "AGPLv3",
        "GNU AGPL",
        "GNU Affero General Public License, version 3",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}

# Standalone clauses that identify a licence family without a notice template.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {variant}General Public License as published by the Free Software Foundation",
        )
        for family, variant in {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}.items()
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}

# Name templates for licences outside the families above. Each placeholder stands for an arbitrary unknown word.
UNKNOWN_NAME_TEMPLATES = (
    "{} License",
    "{} Public License",
    "{} {} License, Version 2.0",
    "{} Software License 1.0",
    "{} Community License, version 3",
)

# Synthetic sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "They studied at MIT before moving to the coast",
    "The Apache web server was released in 1995",
    "Version 2.0 was released under the new name",
    "A driving license is required under the terms of the rental",
    "The general public is not allowed under the bridge",
    "The GNU compiler also runs on BSD systems",
    "This work is available at the library, free of charge",
    "All seats are reserved, and all passengers have rights",
    "The House of Commons debated the creative industries",
    "The prisoner was released under the agreement",
    "You may obtain a copy of the report at the office",
    "Use of this road is governed by the council",
    "This program is distributed with the source code and documentation files",
    "The restaurant is licensed to sell wine",
)


def notices() -> list[tuple[str, str]]:
    """Return all (family, notice text) pairs for known licences."""
    templated_notices = [
        (family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in NOTICE_TEMPLATES
    ]
    return templated_notices + [
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    ]
