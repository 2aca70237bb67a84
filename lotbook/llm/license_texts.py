"""Reference texts and notices for common licenses, labeled by SPDX identifier."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference ``text`` for a ``license``. A match must include all ``key_words``, to rule out similar licenses."""

    license: str
    text: str
    key_words: str = ""


# License names used in one-line notices, each mapped to its required keywords.
_LICENSE_NAMES = {
    "MIT": {"the MIT License": "MIT License"},
    "ISC": {"the ISC License": "ISC License"},
    "Apache-2.0": {"the Apache License, Version 2.0": "Apache 2"},
    "BSD-2-Clause": {"the BSD 2-Clause License": "BSD 2"},
    "BSD-3-Clause": {"the BSD 3-Clause License": "BSD 3"},
    "MPL-2.0": {"the Mozilla Public License, version 2.0": "Mozilla 2"},
    "GPL-2.0": {
        "the GNU General Public License, version 2": "GNU 2",
        "the GPLv2": "GPLv2",
    },
    "GPL-3.0": {
        "the GNU General Public License, version 3": "GNU 3",
        "the GPLv3": "GPLv3",
    },
    "LGPL-2.1": {"the GNU Lesser General Public License, version 2.1": "Lesser 2"},
    "LGPL-3.0": {"the GNU Lesser General Public License, version 3": "Lesser 3"},
    "AGPL-3.0": {"the GNU Affero General Public License, version 3": "Affero"},
    "CC0-1.0": {"CC0 1.0": "CC0"},
}

# The elements of Creative Commons licenses, and the combinations in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# The published texts of short licenses, and the standard file headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at"""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def _creative_commons_names(code: str, version: int) -> dict[str, str]:
    full_name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
    return {
        f"CC {code} {version}.0": f"CC {code} {version}",
        f"a Creative Commons {full_name} {version}.0": f"{full_name} {version}",
    }


def _build_notice_templates() -> list[LicenseTemplate]:
    """Build templates for each license's SPDX tag and its "licensed under" and "released under" notices."""
    cc_names = {
        f"CC-{code}-{version}.0": _creative_commons_names(code, version)
        for code in _CC_CODES
        for version in (3, 4)
    }
    notices = []
    for spdx, names in (_LICENSE_NAMES | cc_names).items():
        notices.append(
            LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}", f"SPDX {spdx}")
        )
        for verb in ("licensed", "released"):
            notices += [
                LicenseTemplate(spdx, f"{verb} under {name}", f"under {keywords}")
                for name, keywords in names.items()
            ]
    return notices


TEMPLATES = (
    *_build_notice_templates(),
    LicenseTemplate("MIT", _MIT, "sublicense"),
    LicenseTemplate("ISC", _ISC, "fee"),
    LicenseTemplate("BSD-2-Clause", _BSD_2, "redistributions"),
    LicenseTemplate("BSD-3-Clause", _BSD_3, "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", _MPL, "Mozilla"),
    LicenseTemplate("GPL-2.0", _GNU.format(name="GNU", version="2"), "GNU 2"),
    LicenseTemplate("GPL-3.0", _GNU.format(name="GNU", version="3"), "GNU 3"),
    LicenseTemplate(
        "LGPL-2.1", _GNU.format(name="GNU Lesser", version="2.1"), "Lesser 2"
    ),
    LicenseTemplate(
        "LGPL-3.0", _GNU.format(name="GNU Lesser", version="3"), "Lesser 3"
    ),
    LicenseTemplate("AGPL-3.0", _GNU.format(name="GNU Affero", version="3"), "Affero"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "all rights reserved"
    ),
)
