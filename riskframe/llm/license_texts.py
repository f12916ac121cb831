"""Default phrases and templates for the license scanner."""

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Names and standard notices of widely used public licenses, keyed by label.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "under the BSD license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": (
        "licensed under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": ("Mozilla Public License",),
    "reserved": (
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
