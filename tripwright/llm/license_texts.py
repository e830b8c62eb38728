"""Reference texts used to train the licence classifier and confirm its predictions."""

# Sentence templates that declare a licence by name.
DECLARATIONS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
)
SPDX_LINE_TEMPLATE = "SPDX-License-Identifier: {}"

# Names used in declarations, by licence family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ),
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
    "proprietary": ("a proprietary license",),
}

# SPDX identifiers, by licence family.
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-or-later",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version."
)

# Standard notices and opening grant clauses, by licence family.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (_GNU_NOTICE.format("General"),),
    "LGPL": (_GNU_NOTICE.format("Lesser General"),),
    "AGPL": (_GNU_NOTICE.format("Affero General"),),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
}

# Licences outside the families above, used as training examples for the unknown class.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License 2.0",
    "the Artistic License",
    "the Boost Software License, Version 1.0",
    "the Open Government Licence v3.0",
    "the SIL Open Font License",
    "the European Union Public Licence",
    "the Common Development and Distribution License",
    "the Open Database License",
    "the zlib License",
    "the GNU Free Documentation License, version 1.3",
)

# Sentences that share vocabulary with licence notices but do not declare a licence.
HARD_NEGATIVES = (
    "She was told to renew her driving license before the end of the year.",
    "A team at MIT released a study of the work done under water.",
    "The Apache web server, version 2.0, is no longer supported.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and human rights groups may attend.",
    "The prisoner was released under supervision.",
    "Only a licensed electrician may do this work.",
    "Send the file to the editor and cc the author by 4 o'clock.",
    "The gnu is an antelope, and the commons were once grazed by sheep.",
    "The source code of this software is available on request.",
    "Under the terms of the treaty, permission is granted to cross the border.",
    "They registered a public domain name for the project.",
)


def build_declarations(names: tuple[str, ...]) -> list[str]:
    """Format every declaration template with each licence name."""
    return [template.format(name) for name in names for template in DECLARATIONS]


def build_standard_templates() -> dict[str, list[str]]:
    """Return the declarations, SPDX lines and notices for each licence family."""
    spdx_lines = {
        family: map(SPDX_LINE_TEMPLATE.format, SPDX_IDENTIFIERS.get(family, ()))
        for family in LICENSE_NAMES
    }
    return {
        family: [
            *build_declarations(names),
            *spdx_lines[family],
            *NOTICES.get(family, ()),
        ]
        for family, names in LICENSE_NAMES.items()
    }
