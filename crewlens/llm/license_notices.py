"""Standard license notice templates, labeled with SPDX identifiers.

A notice that names a license family without a known version is reported as
``LicenseRef-<family>``.
"""

from collections.abc import Iterator

# Phrases that precede a license name.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "under the terms of",
)

# Unversioned licenses: SPDX identifier -> name used in notices.
_NAMES = {
    "MIT": "the MIT License",
    "MIT-0": "the MIT No Attribution License",
    "ISC": "the ISC License",
    "Zlib": "the zlib License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSD-4-Clause": "the BSD 4-Clause License",
    "Unlicense": "the Unlicense",
    "CC0-1.0": "CC0 1.0",
}

# Versioned licenses: family -> (name used in notices, known versions).
_FAMILIES = {
    "Apache": ("the Apache License", ("1.0", "1.1", "2.0")),
    "MPL": ("the Mozilla Public License", ("1.0", "1.1", "2.0")),
    "EPL": ("the Eclipse Public License", ("1.0", "2.0")),
    "BSL": ("the Boost Software License", ("1.0",)),
    "GPL": ("the GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("the GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    "AGPL": ("the GNU Affero General Public License", ("3.0",)),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of {} as published"
    " by the Free Software Foundation, {}, or (at your option) any later version."
)

# Shared grant and clauses used to build the BSD license templates.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer. 2."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)

# Grants and headers: license ID, text, and any required phrases that distinguish the license.
_GRANTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}", "endorse or promote"),
    (
        "BSD-4-Clause",
        f"{_BSD_GRANT} 3. {_BSD_ADVERTISING} the organization. 4. {_BSD_ENDORSEMENT}",
        "All advertising materials",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Apache License, Version 2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, v. 2.0",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a"
        " copy of the software and accompanying documentation covered by this license (the"
        ' "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including"
        " commercial applications, and to alter it and redistribute it freely, subject to the"
        " following restrictions",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def _spellings(version: str) -> list[str]:
    return sorted({version, version.removesuffix(".0")})


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from _NAMES.items()
    for family, (name, versions) in _FAMILIES.items():
        yield f"LicenseRef-{family}", name
        for version in versions:
            for spelling in _spellings(version):
                yield f"{family}-{version}", f"{name}, version {spelling}"
    for code, terms in _CREATIVE_COMMONS.items():
        for name in (f"CC {code}", f"a Creative Commons {terms}"):
            yield f"LicenseRef-CC-{code}", name
            for version in _CREATIVE_COMMONS_VERSIONS:
                yield f"CC-{code}-{version}", f"{name} {version}"


def _iter_gnu_headers() -> Iterator[tuple[str, ...]]:
    for family, (name, versions) in _FAMILIES.items():
        for version in versions if "GNU" in name else ():
            version_clause = (
                f"either version {version.removesuffix('.0')} of the License"
            )
            yield f"{family}-{version}", _GNU_HEADER.format(
                name, version_clause
            ), name, version_clause


def standard_notices() -> list[tuple[str, ...]]:
    """Return the built-in templates as ``(license_id, text, *required_phrases)`` tuples."""
    name_notices = [
        (license_id, f"{prefix} {name}")
        for license_id, name in _iter_license_names()
        for prefix in _NOTICE_PREFIXES
    ]
    spdx_ids = dict.fromkeys(
        license_id
        for license_id, _ in name_notices
        if not license_id.startswith("LicenseRef-")
    )
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in spdx_ids
    ]
    exact_templates = [
        (license_id, text, text) for license_id, text in (*name_notices, *spdx_tags)
    ]
    return [*exact_templates, *_iter_gnu_headers(), *_GRANTS]
