"""Default templates for licence scanning, labelled with their SPDX identifiers."""

from itertools import product
from typing import NamedTuple

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"


class LicenseTemplate(NamedTuple):
    """A licence identifier and one variant of its text."""

    license: str
    text: str


# Standard notices and grant clauses, as published by the licence stewards.
_STANDARD_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
        binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}
_THIRD_BSD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any
    later version."""

# Full names and versions of the licences.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")
_ONE_LINE_NOTICES = (
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MIT", "under the terms of the MIT License"),
    LicenseTemplate("ISC", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License 2.0"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(PROPRIETARY_LICENSE, "All rights reserved"),
)


def default_templates() -> list[LicenseTemplate]:
    """Return the standard texts, one-line notices and SPDX tags of common software and content licences."""
    templates = [
        *map(LicenseTemplate._make, _STANDARD_TEXTS.items()),
        *_ONE_LINE_NOTICES,
    ]
    templates.append(
        LicenseTemplate(
            "BSD-3-Clause", f"{_STANDARD_TEXTS['BSD-2-Clause']} {_THIRD_BSD_CLAUSE}"
        )
    )
    for identifier, (name, version) in _GNU_LICENSES.items():
        templates.append(
            LicenseTemplate(identifier, _GNU_NOTICE.format(name=name, version=version))
        )
        templates.append(LicenseTemplate(identifier, f"{name}, version {version}"))
    for (code, name), version in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        templates.append(
            LicenseTemplate(f"CC-{code}-{version}", f"CC {code} {version}")
        )
        templates.append(
            LicenseTemplate(
                f"CC-{code}-{version}", f"Creative Commons {name} {version}"
            )
        )
    variants = ["MIT-0", *map("-".join, product(_GNU_LICENSES, ("only", "or-later")))]
    identifiers = [
        *dict.fromkeys(template.license for template in templates),
        *variants,
    ]
    return templates + [
        LicenseTemplate(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in identifiers
    ]
