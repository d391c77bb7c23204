"""Default licence templates: short names, standard notices and the texts of short licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a licence. Matching ignores case and ASCII punctuation."""

    label: str
    text: str


KEY_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

OTHER_PHRASES = (
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "Mozilla Public License, v. 2.0"),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-3", "SPDX-License-Identifier: BSD-3-Clause"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The published wording of the licences and of their recommended notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_LGPL_NOTICE = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version {} of the License, or (at
your option) any later version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

FULL_TEXT_TEMPLATES = (
    Template("mit", _MIT),
    Template("isc", _ISC),
    Template("bsd-2", _BSD),
    Template("bsd-3", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("apache-2", _APACHE_NOTICE),
    Template("gpl-2", _GPL_NOTICE.format(2)),
    Template("gpl-3", _GPL_NOTICE.format(3)),
    Template("agpl", _GPL_NOTICE.format(3).replace("General", "Affero General")),
    Template("lgpl", _LGPL_NOTICE.format(2.1)),
    Template("lgpl", _LGPL_NOTICE.format(3)),
    Template("unlicense", _UNLICENSE),
)

TEMPLATES = (*KEY_PHRASES, *OTHER_PHRASES, *FULL_TEXT_TEMPLATES)
