"""Text templates for common licences, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "LicenseRef-Unknown"


class Template(NamedTuple):
    """A licence text variant, with the optional ``name`` in it that identifies the licence."""

    license: str
    text: str
    name: str | None = None


# Aliases for each licence, and the short notice formats in which they appear.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "SSPL-1.0": ["Server Side Public License, version 1"],
    "Unlicense": ["Unlicense"],
}
_NOTICE_FORMATS = [
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
]

# Standard file headers, and the grant clauses of the short licences.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {kind} General Public License as published by the Free Software Foundation,
    either version {version} of the License, or (at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-2.0": _GNU_HEADER.format(kind="", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="", version="3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.0": _GNU_HEADER.format(kind="Library", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser", version="3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}


def standard_templates() -> Iterator[Template]:
    """Yield all built-in templates: grant clauses, SPDX tags and short notices."""
    for license_id, text in _GRANTS.items():
        yield Template(
            license_id,
            text,
            _LICENSE_NAMES[license_id][0] if "License" in text else None,
        )
    for license_id, names in _LICENSE_NAMES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in license_id else ("",):
            tag = f"SPDX-License-Identifier: {license_id}"
            yield Template(license_id, tag + suffix, tag)
        for name in names:
            yield from (
                Template(license_id, fmt.format(name), name) for fmt in _NOTICE_FORMATS
            )
