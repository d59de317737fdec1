"""Licence detection templates: names, notices and grant clauses of common public licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A reference text to match. `name` is unique; several templates may share a `label`."""

    name: str
    label: str
    text: str


# Phrases that identify a licence family, regardless of version.
BASE_PHRASES = (
    LicenceTemplate("cc-by phrase", "cc-by", "cc by"),
    LicenceTemplate("gpl phrase", "gpl", "general public license"),
    LicenceTemplate("reserved phrase", "reserved", "all rights reserved"),
)

_LICENCE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "bsd": ["BSD 2-Clause License", "BSD 3-Clause License"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl-2.0": ["Mozilla Public License Version 2.0"],
}

_LICENCE_CLAUSES = {
    "apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gnu-copyleft": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        LicenceTemplate(name, label, name)
        for label, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *(
        LicenceTemplate(f"{label} clause", label, text)
        for label, text in _LICENCE_CLAUSES.items()
    ),
)
