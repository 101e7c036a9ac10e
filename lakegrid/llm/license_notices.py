"""Wordings by which texts name their license, and the licenses' own texts (``license_texts``, by SPDX identifier)."""

from __future__ import annotations

from importlib.resources import files

# The GNU licenses, with the versions they were published in.
GNU = (
    ("GPL", "General Public License", ("3", "2", "1")),
    ("LGPL", "Lesser General Public License", ("3", "2.1")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
)


def gnu_notices():
    """The short notice of each GNU license and its file headers, for one version only and for later ones too."""
    for family, title, versions in GNU:
        for version in versions:
            name = f"{family}-{version if '.' in version else version + '.0'}"
            yield name, f"licensed under the GNU {title}, version {version}"
            for work in ("program", "library"):
                free = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
                yield name, (f"{free} as published by the Free Software Foundation, either version {version} of the License, or "
                             "(at your option) any later version.")
                yield name, f"{free} version {version} as published by the Free Software Foundation."
                yield name, f"{free} as published by the Free Software Foundation, version {version} of the License."


# Creative Commons licenses: the short name's ending and the words of the title.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
VERSIONS = {"4.0": "4.0 International", "3.0": "3.0 Unported", "2.5": "2.5 Generic", "2.0": "2.0 Generic", "1.0": "1.0 Generic"}


def creative_commons_notices():
    for kind, title in CREATIVE_COMMONS.items():
        for version, place in VERSIONS.items():
            # Before version 4.0 the title read NoDerivs.
            full = f"{title if version == '4.0' else title.replace('NoDerivatives', 'NoDerivs')} {place}"
            name = f"CC-{kind}-{version}"
            yield name, f"licensed under CC {kind} {version}"
            yield name, f"licensed under a Creative Commons {full} License"
            yield name, f"This work is licensed under a Creative Commons {full} License"
            yield name, f"Creative Commons {full}"


# Titles by which "licensed under the ..." and the like name a license.
TITLES = (
    ("Apache-2.0", "Apache 2.0 License"), ("Apache-2.0", "Apache License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-1.0", "Eclipse Public License, version 1.0"),
    ("ISC", "ISC License"), ("Unlicense", "Unlicense"), ("Zlib", "zlib License"), ("0BSD", "Zero-Clause BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD", "BSD License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("Artistic-2.0", "Artistic License 2.0"), ("CC0-1.0", "CC0 1.0 Universal"),
)


def license_texts():
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


# Notices by SPDX identifier, with their usual wordings.
WORDINGS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
     "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    *gnu_notices(),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    *creative_commons_notices(),
    *((name, f"{verb} under the {title}") for name, title in TITLES for verb in ("licensed", "released", "distributed")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
TEXTS = tuple(license_texts())
TAGGED = dict.fromkeys(name for name, _ in WORDINGS + TEXTS if name != "BSD" and not name.startswith("LicenseRef-"))
NOTICES = (*WORDINGS, *((name, f"SPDX-License-Identifier: {name}") for name in TAGGED), *TEXTS)
