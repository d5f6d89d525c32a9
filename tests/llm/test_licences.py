"""Official licence texts, notices, headings and tags are recognised as their own licence only."""

from __future__ import annotations

from tonecast.llm.licence_scan import NAMES, licences

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
ENDORSE = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
FREE = """Foobar is free software: you can redistribute it and/or modify it under
the terms of the GNU {} Public License as published by the Free
Software Foundation, {}"""
LATER = "either version {} of the License, or (at your option) any later version."

TEXTS = [
    ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Nobody\n\n{PERMISSION}, subject to the following conditions:\n"),
    ("MIT-0", f"MIT No Attribution\n\nCopyright 2020 A. Nobody\n\n{PERMISSION}.\n"),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + ENDORSE.format("the copyright holder")),
    ("BSD-3-Clause", BSD + ENDORSE.format("Example Inc.")),
    ("BSD-4-Clause", BSD + "3. All advertising materials mentioning features or use of this software must\n   display the following acknowledgement:\n" + ENDORSE.format("the University")),
    ("ISC", ISC + ", provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("0BSD", ISC + ".\n"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n"),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("GPL-3.0-only", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n" + FREE.format("General", LATER.format(2))),
    ("GPL-2.0-only", FREE.format("General", "version 2.")),
    ("GPL-3.0-or-later", FREE.format("General", LATER.format(3))),
    ("LGPL-2.1-or-later", FREE.format("Lesser General", LATER.format("2.1"))),
    ("LGPL-3.0-or-later", FREE.format("Lesser General", LATER.format(3))),
    ("AGPL-3.0-or-later", FREE.format("Affero General", LATER.format(3))),
    ("GPL-3.0-only", "Released under the GPLv3."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-3.0", "Licensed under CC BY-NC-ND 3.0"),
    ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
]


def test_texts_and_notices_are_recognised_as_themselves(spark):
    texts = TEXTS + [(name, f"# SPDX-License-Identifier: {name}\nimport this") for name in NAMES]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = [r.licences for r in licences(docs).orderBy("doc_id").collect()]
    for (name, text), found in zip(texts, got, strict=True):
        assert found == [name], text


def test_tags_may_name_several_licences(spark):
    texts = ["// SPDX-License-Identifier: (MIT OR Apache-2.0)", "/* SPDX-License-Identifier: GPL-2.0+ */", "SPDX-License-Identifier: Unheard-Of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences(docs).orderBy("doc_id").collect()
    assert [(r.licences, r.n_unknown) for r in got] == [(["Apache-2.0", "MIT"], 0), (["GPL-2.0-or-later"], 0), ([], 1)]
