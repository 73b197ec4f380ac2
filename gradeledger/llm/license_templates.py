"""License detection templates, taken from each license's standard notice or opening sentences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its notice text, with key phrases marked in square brackets.

    A text must contain every key phrase word for word to match. The remaining words only raise the match score.
    """

    label: str
    notice: str


# Short-form references to three licenses, matched wherever their words appear consecutively.
BASE_PHRASES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), [to deal in the Software without restriction]',
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted provided that] the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or [distribute this software for any purpose] "
        "[with or without fee] is hereby granted",
    ),
    Template("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    Template("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc-by-nd", "licensed under [CC BY-ND] 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("all-rights-reserved", "Copyright. [All rights reserved]"),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
