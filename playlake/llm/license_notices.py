"""Phrases and notice templates used for license detection."""

# License names mapped to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    " as published by the Free Software Foundation"
)

# (label, text) pairs for the standard notices and opening clauses of common licenses.
TEMPLATES = (
    ("agpl", _GNU_GRANT.format("Affero ")),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", _GNU_GRANT.format("")),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    ("lgpl", _GNU_GRANT.format("Lesser ")),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
