"""Common licence notices and texts, as they are written into files and pages."""

from importlib.resources import files

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    ],
    "Apache-1.1": ["Apache License, Version 1.1", "The Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License version 2 as published by the Free Software Foundation.""",
    ],
    "LGPL-2.0": ["""This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
        """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically
        designed to ensure cooperation with the community in the case of network server software.""",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means."""],
    "CC0-1.0": [
        "Licensed under CC0 1.0 Universal.",
        """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
        software to the public domain worldwide.""",
        """To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or
        neighboring rights to this work.""",
    ],
    "EPL-1.0": ["""This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which
        accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""],
    "EPL-2.0": [
        """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is
        available at https://www.eclipse.org/legal/epl-2.0/""",
        """The accompanying program is provided under the terms of this Eclipse Public License ("Agreement"). Any use, reproduction or
        distribution of the program constitutes recipient's acceptance of this Agreement. 1. Definitions "Contribution" means:
        a) in the case of the initial Contributor, the initial content Distributed under this Agreement""",
    ],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "BSD": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""],
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _title in _CREATIVE_COMMONS.items():
    NOTICES[f"CC-{_code}-4.0"] = [
        f"Licensed under CC {_code} 4.0.",
        f"This work is licensed under a Creative Commons {_title} 4.0 International License.",
        f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this
        Creative Commons {_title} 4.0 International Public License ("Public License").""",
    ]
    NOTICES[f"CC-{_code}-4.0"].append(f"Creative Commons {_title} 4.0 International")
    for _version, _port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported")):
        _older = _title.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_code}-{_version}"] = [f"Licensed under CC {_code} {_version}.", f"Creative Commons {_older} {_version} {_port}"]

#: Licences whose whole text is a template too. Whole texts of the others are found by a passage of their own.
WHOLE = ("Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")
for _name in WHOLE:
    NOTICES[_name].append(files("salesfold.llm").joinpath("licenses", f"{_name}.txt").read_text("utf-8"))
