"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Stop words that can appear in any license name or tag, and so do not identify a specific license.
GENERIC_WORDS = "identifier international license licensed public software spdx the under v version".split()

# Names used for each license in notices and titles.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}

# Distinctive phrases from the licenses and their standard headers.
PHRASES = [
    (
        "AGPL-3.0",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "Apache-2.0",
        "Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this",
    ),
    (
        "GPL-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    (
        "GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    (
        "LGPL-2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    ),
    (
        "LGPL-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (RIGHTS_RESERVED, "All rights reserved"),
]

# The standard GNU headers differ by only a word or two, so the full grant text is needed to distinguish them.
_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
GRANTS = [
    ("AGPL-3.0", _GNU_GRANT.format("Affero General", "3")),
    ("GPL-1.0", _GNU_GRANT.format("General", "1")),
    ("GPL-2.0", _GNU_GRANT.format("General", "2")),
    ("GPL-3.0", _GNU_GRANT.format("General", "3")),
    ("LGPL-2.0", _GNU_GRANT.format("Library General", "2")),
    ("LGPL-2.1", _GNU_GRANT.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_GRANT.format("Lesser General", "3")),
]


def load_full_texts() -> dict[str, str]:
    """Load the license texts bundled with the package, keyed by identifier."""
    files = sorted(
        (resources.files(__package__) / "license_texts").iterdir(),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".txt")
    }


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return (`license`, `text`) templates for each license's names, SPDX tag, phrases and full text, if bundled."""
    templates = [
        *((license_id, name) for license_id, names in NAMES.items() for name in names),
        *(
            (license_id, f"Licensed under the {names[0]}")
            for license_id, names in NAMES.items()
        ),
        *(
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in NAMES
        ),
        *PHRASES,
        *GRANTS,
        *load_full_texts().items(),
    ]
    rows = [
        F.struct(F.lit(license_id).alias("license"), F.lit(text).alias("text"))
        for license_id, text in templates
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
