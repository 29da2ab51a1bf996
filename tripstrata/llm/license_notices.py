"""Labelled training data for the license classifier."""

UNKNOWN = "unknown"

# Each entry is (license family, SPDX identifier or None, published notice text or a common short form).
NOTICES = [
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Licensed under the MIT License."),
    ("MIT", "MIT", "Distributed under the terms of the MIT license."),
    ("MIT", "MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Apache-2.0", "Released under the Apache 2.0 license."),
    ("Apache", "Apache-2.0", "Distributed under the Apache License 2.0."),
    ("Apache", "Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache",
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD", "BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD", "BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", "BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", None, "Use of this source code is governed by a BSD-style license."),
    (
        "BSD",
        None,
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("GPL", "GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL", "GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL", "GPL-3.0", "Released under the GNU GPL v3."),
    ("GPL", "GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL", "GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    (
        "GPL",
        None,
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "LGPL",
        "LGPL-2.1",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    (
        "LGPL",
        "LGPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ),
    ("LGPL", "LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    (
        "LGPL",
        None,
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    (
        "AGPL",
        "AGPL-3.0",
        "Licensed under the GNU Affero General Public License, version 3.",
    ),
    ("AGPL", "AGPL-3.0", "SPDX-License-Identifier: AGPL-3.0"),
    (
        "AGPL",
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    ("MPL", "MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "MPL",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("MPL", "MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY", "CC-BY-4.0", "Licensed under CC BY 4.0."),
    (
        "CC-BY",
        "CC-BY-4.0",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    ("CC-BY-SA", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "CC-BY-SA",
        None,
        "Available under the Creative Commons Attribution-ShareAlike License.",
    ),
    (
        "CC-BY-SA",
        "CC-BY-SA-4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("CC-BY-ND", "CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    (
        "CC-BY-ND",
        "CC-BY-ND-4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    ("CC-BY-NC", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC", "CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    (
        "CC-BY-NC",
        "CC-BY-NC-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    (
        "public-domain",
        "CC0-1.0",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    ("public-domain", "CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    (
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("proprietary", None, "All rights reserved."),
    (
        "proprietary",
        None,
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    (
        "proprietary",
        None,
        "No part of this publication may be reproduced without prior written permission.",
    ),
]

# Sentences that share vocabulary with license notices but do not identify any license family.
HARD_NEGATIVES = [
    "Drivers must be licensed under the road traffic act.",
    "The prisoners were released under the terms of the truce.",
    "The report was distributed under the seal of the general office.",
    "Licensed under the terms of a separate agreement.",
    "Released under the license that is named below.",
    "The library is open to the general public free of charge.",
    "She studied at MIT and later worked for a software foundation.",
    "The site runs on the Apache web server, version 2.0.",
    "The gnu is an antelope of the southern plains.",
    "Version 3 of this program adds source and binary files.",
    "All seats are reserved, and all members have equal rights.",
    "You may obtain a copy of the permit at the town hall.",
    "Each file should start with an SPDX-License-Identifier line.",
    "Sales rose by 4.0 percent in the creative industries.",
]
