"""Common license notice templates, keyed by SPDX identifier where one exists."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_creative_commons_templates(terms: str, version: str) -> tuple[str, ...]:
    expanded_terms = "-".join(
        _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
    )
    return (
        f"Licensed under CC {terms} {version}",
        f"Licensed under a Creative Commons {expanded_terms} {version}",
    )


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name} Public License, version {version}",
        "free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} Public License as published by the Free Software Foundation, either version {version} "
        "of the License",
    )


_BASE_TEMPLATES = {
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License",),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0",),
} | {
    f"CC-{terms}-{version}": _build_creative_commons_templates(terms, version)
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}

TEMPLATES = {
    name: (*texts, f"SPDX-License-Identifier: {name}")
    for name, texts in _BASE_TEMPLATES.items()
} | {"All-Rights-Reserved": ("All rights reserved",)}

# The scanner searches around these words and each template's distinctive words. Every template must contain one.
ANCHOR_WORDS = ("license", "licensed", "reserved", "permission", "domain")

# Words that change the meaning of a notice, in addition to numbers and the words in any license identifier.
NEGATIONS = frozenset({"no", "not", "never", "longer"})
QUALIFIERS = frozenset(
    {
        "gnu",
        "lesser",
        "affero",
        "mozilla",
        *map(str.lower, _CREATIVE_COMMONS_TERMS.values()),
    }
)
