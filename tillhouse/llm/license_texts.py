"""Templates for common license texts and notices, as (label, markup) pairs."""

from __future__ import annotations


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_NAME_PLACEHOLDER = '<<var;name="name";match=".+">>'
_GRANT_VERB = _one_of(
    "licensed", "licenced", "released", "distributed", "published", "available"
)
_LICENSED_UNDER = f"{_GRANT_VERB} under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
_LICENSE = _one_of("license", "licence")
_VERSION = _optional(
    f"{_optional('version')} {_one_of('1', '2', '3', '4', 'v2', 'v3')}"
)
_MINOR_VERSION = _optional(_one_of("0", "1", "5"))
_SOFTWARE = _one_of("software", "materials", "work")

_MIT_TEMPLATE = f"""
{_optional("MIT License")} {_optional(f"Copyright {_NAME_PLACEHOLDER}")}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice {_optional("(including the next paragraph)")} shall be included in all copies or
substantial portions of the {_SOFTWARE}. THE {_SOFTWARE} IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT
SHALL {_NAME_PLACEHOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_SOFTWARE} OR THE USE OR OTHER
DEALINGS IN THE {_SOFTWARE}.
"""

_ISC_TEMPLATE = f"""
Permission to use, copy, modify, {_one_of("and", "and or")} distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME_PLACEHOLDER} DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {_optional("1.")} Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_NAME_PLACEHOLDER} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_NAME_PLACEHOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED.
"""

_MPL_TEMPLATE = f"""
This Source Code Form is subject to the terms of the Mozilla Public License,
{_one_of("v", "version")} 2.0.
"""

# Creative Commons conditions other than attribution, mapped to their spelling variants.
_CC_CONDITIONS = {
    "nc": _one_of("NonCommercial", "Non-Commercial"),
    "nd": _one_of("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "sa": _one_of("ShareAlike", "Share Alike"),
}


def _build_gnu_templates(label: str, variant: str) -> list[tuple[str, str]]:
    title = _one_of(f"{variant} General Public License", label)
    grant = (
        f"you can redistribute it and/or modify it under the terms of the GNU {title}"
    )
    return [
        (
            label,
            f"{_LICENSED_UNDER} {_optional('GNU')} {title} {_VERSION} {_MINOR_VERSION}",
        ),
        (label, f"is free software: {grant}"),
    ]


def _build_creative_commons_templates(*conditions: str) -> list[tuple[str, str]]:
    label = "-".join(["cc-by", *conditions])
    conditions_markup = " ".join(_CC_CONDITIONS[condition] for condition in conditions)
    edition = f"{_VERSION} {_MINOR_VERSION} {_optional(_one_of('International', 'Unported', 'Generic'))}"
    return [
        (
            label,
            f"{_optional(_LICENSED_UNDER)} {label} {_one_of('1', '2', '3', '4')} {_MINOR_VERSION}",
        ),
        (
            label,
            f"Creative Commons Attribution {conditions_markup} {edition} {_LICENSE}",
        ),
    ]


LICENSE_TEMPLATES = (
    ("mit", _MIT_TEMPLATE),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC_TEMPLATE),
    ("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_optional('Version')} 2.0",
    ),
    ("mpl-2.0", _MPL_TEMPLATE),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", f"{_optional(_LICENSED_UNDER)} CC0 1.0 {_optional('Universal')}"),
    *_build_gnu_templates("gpl", ""),
    *_build_gnu_templates("lgpl", "Lesser"),
    *_build_gnu_templates("agpl", "Affero"),
    *_build_creative_commons_templates(),
    *_build_creative_commons_templates("sa"),
    *_build_creative_commons_templates("nd"),
    *_build_creative_commons_templates("nc"),
    *_build_creative_commons_templates("nc", "sa"),
    *_build_creative_commons_templates("nc", "nd"),
)
