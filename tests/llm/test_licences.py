"""Licence notices as projects usually write them."""

from __future__ import annotations

from dealerlake.llm import licences

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES_CLAUSE = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
NOTICES = [
    (BSD, "BSD-2-Clause"),
    (BSD + NAMES_CLAUSE.format("the copyright holder"), "BSD-3-Clause"),
    (BSD + NAMES_CLAUSE.format("Example Org, Inc"), "BSD-3-Clause"),
    ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    ("## License\nThis project is licensed under the **ISC License** - see the [LICENSE.md](LICENSE.md) file for "
     "details.", "ISC"),
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
    ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    (" * This program is free software; you can redistribute it and/or modify\n"
     " * it under the terms of the GNU General Public License version 2 as\n"
     " * published by the Free Software Foundation.\n", "GPL-2.0-only"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version.", "AGPL-3.0-or-later"),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n"
     " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
     " * file, You can obtain one at http://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
    ("The MIT campus is large. It is licensed. Permission is granted.", None),
]


def test_usual_notices(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string")
    found = licences.licence_notices(docs, licences.catalogue(spark)).collect()
    assert sorted((r.doc_id, r.licence, r.notices) for r in found) == [
        (i, name, 1) for i, (_, name) in enumerate(NOTICES) if name]


def test_a_shorter_notice_elsewhere_still_counts(spark):
    text = BSD + NAMES_CLAUSE.format("the copyright holder") + "\nOther parts:\n\n" + BSD
    docs = spark.createDataFrame([(1, text), (1, None)], "doc_id long, text string")
    rules = licences.catalogue(spark)
    assert {(r.licence, r.notices) for r in licences.licence_notices(docs, rules).collect()} == {
        ("BSD-2-Clause", 1), ("BSD-3-Clause", 1)}
    assert licences.licence_notices(docs.limit(0), rules).count() == 0
