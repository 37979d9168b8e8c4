"""Known licence sentence patterns and the rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and its space-separated sequence of sentence ids; a ``?`` suffix means optional."""

    license: str
    sentences: str


# Sentences that contain none of these keywords are treated as unrelated to licensing.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "creative",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "endorse",
)

_VERSION_PREFIX = (
    "(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?"
)
_CC_ATTRIBUTION = (
    "(?:cc|creative commons|creativecommons org licenses) (?:by|attribution)"
)
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv(?:ative)?s)"

# Regexes over normalised sentences, based on the licence texts and their standard notices.
# If two match at the same position the first takes precedence, so specific patterns come first.
SENTENCE_PATTERNS = {
    "denial": "(?:not|no longer|never) (?:licensed|released|distributed|available) under.*",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "software is provided(?: by .{1,80}?)? as is",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "names_apache_2": f"apache(?: software)?(?: license)?{_VERSION_PREFIX}2(?: 0)?",
    "names_mit": "mit license|(?:under(?: the)?|license|identifier) mit",
    "names_isc": "isc license|identifier isc",
    "names_bsd_3": "bsd 3 clause|3 clause bsd|(?:new|modified) bsd license",
    "names_bsd_2": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "names_agpl_3": f"(?:affero general public license(?: agpl)?|agpl){_VERSION_PREFIX}3",
    "names_lgpl_3": f"(?:lesser general public license(?: lgpl)?|lgpl){_VERSION_PREFIX}3",
    "names_lgpl_2_1": f"(?:lesser general public license(?: lgpl)?|lgpl){_VERSION_PREFIX}2 1",
    "names_gpl_3": f"(?:gnu general public license(?: gpl)?|gpl){_VERSION_PREFIX}3",
    "names_gpl_2": f"(?:gnu general public license(?: gpl)?|gpl){_VERSION_PREFIX}2",
    "names_mpl_2": f"(?:mozilla public license|mpl){_VERSION_PREFIX}2(?: 0)?",
    "or_later": "or (?:at your option )?(?:any )?later",
    "names_cc0": "cc0|creative commons zero",
    "names_cc_by_nc_sa": f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "names_cc_by_nc_nd": f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "names_cc_by_nc": f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL}",
    "names_cc_by_sa": f"{_CC_ATTRIBUTION} {_SHARE_ALIKE}",
    "names_cc_by_nd": f"{_CC_ATTRIBUTION} {_NO_DERIVATIVES}",
    "names_cc_by": _CC_ATTRIBUTION,
    "version_4": "4 0",
    "public_domain": "(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
    "copyright": "copyright (?:c )?[0-9]{4}",
}

_CC_VARIANTS = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_GNU_LICENSES = ("AGPL-3", "LGPL-3", "LGPL-2.1", "GPL-3", "GPL-2")


def _license_sentence_id(name: str) -> str:
    return "names_" + name.lower().replace("-", "_").replace(".", "_")


def _build_gnu_rules(name: str) -> tuple[LicenseRule, ...]:
    full_name = name if "." in name else f"{name}.0"
    return (
        LicenseRule(f"{full_name}-or-later", f"{_license_sentence_id(name)} or_later"),
        LicenseRule(f"{full_name}-only", _license_sentence_id(name)),
    )


def _build_cc_rules(variant: str) -> tuple[LicenseRule, ...]:
    name = f"CC-{variant}"
    return LicenseRule(
        f"{name}-4.0", f"{_license_sentence_id(name)} version_4"
    ), LicenseRule(name, _license_sentence_id(name))


# Rules are applied in order, and each consumes the sentences it matches. Licence names are SPDX
# identifiers where available.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "rights_reserved? bsd_grant bsd_source bsd_binary as_is"
    ),
    LicenseRule(
        "MIT", "names_mit? copyright? rights_reserved? mit_grant mit_notice as_is?"
    ),
    LicenseRule("ISC", "names_isc? copyright? isc_grant as_is"),
    LicenseRule("Apache-2.0", "rights_reserved? names_apache_2 apache_compliance"),
    LicenseRule("Unlicense", "unlicense_grant"),
    *(rule for name in _GNU_LICENSES for rule in _build_gnu_rules(name)),
    *(rule for variant in _CC_VARIANTS for rule in _build_cc_rules(variant)),
    LicenseRule("Apache-2.0", "names_apache_2"),
    LicenseRule("MIT", "names_mit"),
    LicenseRule("ISC", "names_isc"),
    LicenseRule("BSD-3-Clause", "names_bsd_3"),
    LicenseRule("BSD-2-Clause", "names_bsd_2"),
    LicenseRule("MPL-2.0", "names_mpl_2"),
    LicenseRule("CC0-1.0", "public_domain? names_cc0"),
    LicenseRule("Public-Domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "rights_reserved"),
)
