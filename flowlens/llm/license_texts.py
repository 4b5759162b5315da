"""Wording of common licence notices, as their publishers ask to place them."""

LICENSE_TEXTS = {
    "All rights reserved": [
        "All rights reserved.",
    ],
    "MIT": [
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    ],
    "Apache-2.0": [
        "Apache-2.0",
        "Apache License 2.0",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ],
    "GPL-3.0": [
        "GPL-3.0",
        "GPLv3",
        "GPL v3",
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ],
    "GPL-2.0": [
        "GPL-2.0",
        "GPLv2",
        "GPL v2",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ],
    "AGPL-3.0": [
        "AGPL-3.0",
        "AGPLv3",
        "AGPL v3",
        "GNU Affero General Public License",
    ],
    "LGPL": [
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv2.1",
        "LGPLv3",
        "GNU Lesser General Public License",
    ],
    "BSD": [
        "BSD License",
        "BSD 2-Clause",
        "BSD 3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    ],
    "ISC": [
        "ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "MPL-2.0": [
        "MPL-2.0",
        "Mozilla Public License 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    ],
    "CC0-1.0": [
        "CC0 1.0",
        "Creative Commons Zero",
    ],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
}
