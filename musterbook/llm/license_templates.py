"""Notice templates for well-known licences, keyed by SPDX identifier.

The templates cover each licence's public name and the file header recommended by its steward.
Full licence texts are not bundled; use ``load_license_texts`` to load them from a directory.
"""

from pathlib import Path

# Label for a notice that grants no rights. It is not on the SPDX licence list.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Format strings for one-line licence notices.
_GRANTS = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "This file is distributed under the terms of {}",
)

_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.2": ("the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("the GNU General Public License, version 1",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMES |= {
    f"CC-{code}-{version}": (
        f"CC {code} {version}",
        f"a Creative Commons {terms} {version} {scope} License",
    )
    for code, terms in _CREATIVE_COMMONS.items()
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
    of the GNU {} Public License as published by the Free Software Foundation, either version {} of
    the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_NOTICES = {
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "CC0-1.0": "Creative Commons Legal Code: CC0 1.0",
    "GPL-1.0": _GNU.format("General", "1"),
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.0": _GNU.format("Library General", "2"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *_NOTICES.items(),
    *(
        (spdx_id, grant.format(name))
        for spdx_id in _NAMES
        for name in _NAMES[spdx_id]
        for grant in _GRANTS
    ),
)


def load_license_texts(folder: str) -> list[tuple[str, str]]:
    """Load full licence texts from a local directory as extra templates, named after their files."""
    entries = sorted(Path(folder).iterdir())
    files = (entry for entry in entries if entry.is_file() and not entry.is_symlink())
    return [
        (file.name.removesuffix(".txt"), file.read_text(errors="replace"))
        for file in files
    ]
