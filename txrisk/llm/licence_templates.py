"""Licence grant and notice templates, grouped by licence family."""

from itertools import product

# Common licence names in each family.
NAMES = {
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "mit": ("the MIT License", "the MIT licence", "MIT"),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ),
    "mpl": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "gpl": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0 1.0", "CC0 1.0 Universal", "the Unlicense"),
}

# Sentence templates that grant a licence by name.
GRANTS = (
    "Licensed under {}.",
    "Released under {}.",
    "Available under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "SPDX-License-Identifier: {}",
)

# The opening text of each licence's standard notice.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    " Public License as published by the Free Software Foundation"
)
NOTICES = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "gpl": (_GNU_NOTICE.format("General"),),
    "lgpl": (_GNU_NOTICE.format("Lesser General"),),
    "agpl": (_GNU_NOTICE.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that use licence vocabulary but do not grant a known licence.
HARD_NEGATIVES = (
    "She renewed her driving license last week.",
    "He studied physics at MIT.",
    "The Apache server was released under pressure.",
    "The general public has rights as well.",
    "All seats are reserved.",
    "The clinic is licensed under state law.",
    "Version 2.0 is available under the downloads tab.",
    "The gnu is a lesser known antelope.",
    "This work is creative, and free of charge.",
    "The domain is open to the public.",
    *(grant.format("a license of its own") for grant in GRANTS),
)


def default_templates() -> dict[str, list[str]]:
    """Return each family's notices plus every combination of grant template and licence name."""
    return {
        family: [
            *NOTICES.get(family, ()),
            *(
                grant.format(name)
                for grant, name in product(GRANTS, NAMES.get(family, ()))
            ),
        ]
        for family in NAMES | NOTICES
    }
