"""Text templates for license detection: common notices and headers, plus each license's title and an excerpt."""

from typing import NamedTuple


class License(NamedTuple):
    """A license, named by its SPDX id where it has one. Templates within a `family` differ by only a few keywords.

    The keywords come from `name` and `marks`. A passage matches a template only if it has all that template's keywords.
    """

    name: str
    family: str
    terms: str
    wordings: tuple[str, ...]
    marks: str = ""


# Ordered from least to most restrictive.
TERMS = ["public_domain", "permissive", "copyleft", "restricted", "reserved"]


# An excerpt from each license that is unique within its family.
GNU_PASSAGES = {
    "GPL-1.0": "The license agreements of most software companies try to keep users at the mercy of those companies.",
    "GPL-2.0": (
        "(Some other Free Software Foundation software is covered by the GNU Lesser General Public License instead.) "
        "You can apply it to your programs, too."
    ),
    "GPL-3.0": (
        "Finally, every program is threatened constantly by software patents. States should not allow patents to "
        "restrict development and use of software on general-purpose computers"
    ),
    "LGPL-2.1": (
        "This license, the Lesser General Public License, applies to some specially designated software "
        "packages--typically libraries"
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below."
    ),
    "AGPL-3.0": (
        "a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation "
        "with the community in the case of network server software."
    ),
}


def _build_gnu_license(
    spdx_id: str, title: str, version: str, release_date: str
) -> License:
    templates = (
        f"licensed under the GNU {title}, version {version}",
        f"SPDX-License-Identifier: {spdx_id}",
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
        "version.",
        f"GNU {title}, Version {version}, {release_date}",
        GNU_PASSAGES[spdx_id],
    )
    return License(
        spdx_id, "GNU", "copyleft", templates, marks=f"Lesser Affero {version}"
    )


# The code, title and terms of each Creative Commons license, followed by each version's international edition name.
CREATIVE_COMMONS = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _build_cc_license(code: str, title: str, terms: str, version: str) -> License:
    title = title.replace("NoDerivatives", "NoDerivs") if version == "3.0" else title
    edition = CC_VERSIONS[version]
    templates = (
        f"licensed under CC {code} {version}",
        f"licensed under a Creative Commons {title} {version} {edition} License",
        f"SPDX-License-Identifier: CC-{code}-{version}",
        f"{title} {version} {edition}",
        f"Creative Commons {title} {version} License",
        f"{title} License {version}",
        f"CC {code} {version}",
        f"/licenses/{code.lower()}/{version}/",
    )
    if version == "4.0":
        templates += (
            f"terms and conditions of this Creative Commons {title} 4.0 International Public License",
        )
    return License(f"CC-{code}-{version}", "CC", terms, templates, marks=title)


BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

LICENSES = (
    License(
        "MIT",
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "SPDX-License-Identifier: MIT",
            "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software",
        ),
    ),
    License(
        "Apache-2.0",
        "Apache",
        "permissive",
        (
            "under the Apache License, Version 2.0",
            "SPDX-License-Identifier: Apache-2.0",
            "Apache 2.0 License",
            "Apache License 2.0",
            "Apache License, Version 2.0, January 2004",
            '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
            "Sections 1 through 9 of this document.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        (
            BSD_CONDITIONS,
            "SPDX-License-Identifier: BSD-2-Clause",
            "BSD 2-Clause License",
            'BSD 2-Clause "Simplified" License',
        ),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        (
            BSD_CONDITIONS + BSD_ENDORSEMENT,
            "SPDX-License-Identifier: BSD-3-Clause",
            "BSD 3-Clause License",
            'BSD 3-Clause "New" or "Revised" License',
        ),
        marks="endorse",
    ),
    License(
        "ISC",
        "ISC",
        "permissive",
        (
            "SPDX-License-Identifier: ISC",
            "under the ISC License",
            "ISC License (ISC)",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    License(
        "MPL-2.0",
        "MPL",
        "copyleft",
        (
            "subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL-2.0",
            "Mozilla Public License Version 2.0",
            '"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in '
            "Exhibit A, the Executable Form of such Source Code Form",
        ),
    ),
    _build_gnu_license("GPL-1.0", "General Public License", "1", "February 1989"),
    _build_gnu_license("GPL-2.0", "General Public License", "2", "June 1991"),
    _build_gnu_license("GPL-3.0", "General Public License", "3", "29 June 2007"),
    _build_gnu_license(
        "LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"
    ),
    _build_gnu_license(
        "LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"
    ),
    _build_gnu_license(
        "AGPL-3.0", "Affero General Public License", "3", "19 November 2007"
    ),
    *(
        _build_cc_license(*variant, version)
        for version in CC_VERSIONS
        for variant in CREATIVE_COMMONS
    ),
    License(
        "CC0-1.0",
        "CC0",
        "public_domain",
        (
            "CC0 1.0 Universal",
            "SPDX-License-Identifier: CC0-1.0",
            "/publicdomain/zero/1.0/",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
            "surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
    License(
        "Unlicense",
        "Unlicense",
        "public_domain",
        (
            "This is free and unencumbered software released into the public domain.",
            "SPDX-License-Identifier: Unlicense",
            "under the Unlicense",
            "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
            "source code form or as a compiled binary",
        ),
    ),
    License("All-Rights-Reserved", "Reserved", "reserved", ("All rights reserved.",)),
)
