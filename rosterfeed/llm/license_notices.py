"""Standard notice texts for common licenses, with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    license: str
    text: str


# GNU licenses as (identifier, name, version).
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]

# Creative Commons licenses as (abbreviation, name).
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

STANDARD_NOTICES = (
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Notice("Apache-2.0", "Apache License, Version 2.0"),
    Notice("MIT", "under the MIT License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Notice(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Notice(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Notice("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("CC0-1.0", "CC0 1.0 Universal"),
    *(
        Notice(identifier, text)
        for identifier, name, version in _GNU_LICENSES
        for text in (
            f"GNU {name}, version {version}",
            f"GNU {name} as published by the Free Software Foundation, either version {version} "
            "of the License, or (at your option) any later version",
        )
    ),
    *(
        Notice(f"CC-{abbreviation}-4.0", text)
        for abbreviation, name in _CREATIVE_COMMONS_LICENSES
        for text in (f"CC {abbreviation} 4.0", f"Creative Commons {name} 4.0")
    ),
)
