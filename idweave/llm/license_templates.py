"""License names and notice templates, mapped to their license labels."""

# Names that identify a license by an exact phrase match anywhere in the text.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Short declarations and characteristic sentences from the public license texts.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Apache License, Version 2.0": "apache",
    "SPDX-License-Identifier: Apache": "apache",
    (
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS'
    ): "apache",
    "BSD 2-Clause": "bsd",
    "BSD 3-Clause": "bsd",
    (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ): "bsd",
    "CC BY 4.0": "cc-by",
    "Creative Commons Attribution 4.0": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0": "cc0",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ): "isc",
    "GNU Lesser General Public License": "lgpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ): "mit",
    "Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
