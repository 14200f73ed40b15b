"""Licence notices to search for, as lower-cased words in their order.

Each entry: label, words of the notice, and the phrases in it that must stand in
a text for the notice to count; they name the version if the label does. The first
three are short phrases that count by themselves.
"""

PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

NOTICES = [
    ("apache", "licensed under the apache license", ["apache license"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("apache-2.0", "apache license version 2 0 january 2004", ["apache license version 2"]),
    ("apache-2.0", "apache license 2 0", ["apache license 2"]),
    ("apache-2.0", "apache license v2 0", ["apache license v2"]),
    ("apache-2.0", "apache 2 0", ["apache 2 0"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("mit", "released under the mit licence", ["mit licence"]),
    ("mit", "license mit", ["license mit"]),
    ("mit", "mit licensed", ["mit licensed"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["hereby granted free of charge to any person obtaining"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["use in source and binary forms"]),
    ("bsd", "released under the bsd license", ["bsd license"]),
    ("bsd", "bsd 2 clause", ["bsd 2 clause"]),
    ("bsd", "bsd 3 clause", ["bsd 3 clause"]),
    ("bsd", "2 clause bsd", ["2 clause bsd"]),
    ("bsd", "3 clause bsd", ["3 clause bsd"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", ["gnu general public license", "version 3"]),
    ("gpl-3.0", "gnu general public license v3 0", ["gnu general public license v3"]),
    ("gpl-3.0", "gpl version 3", ["gpl version 3"]),
    ("gpl-3.0", "gpl v3", ["gpl v3"]),
    ("gpl-3.0", "gpl 3 0", ["gpl 3 0"]),
    ("gpl-3.0", "gplv3", ["gplv3"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license", ["gnu general public license", "version 2"]),
    ("gpl-2.0", "gnu general public license v2 0", ["gnu general public license v2"]),
    ("gpl-2.0", "gpl version 2", ["gpl version 2"]),
    ("gpl-2.0", "gpl v2", ["gpl v2"]),
    ("gpl-2.0", "gpl 2 0", ["gpl 2 0"]),
    ("gpl-2.0", "gplv2", ["gplv2"]),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license", ["general public license"]),
    ("gpl", "released under the gnu gpl", ["gnu gpl"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["lesser general public license"]),
    ("lgpl", "lgpl", ["lgpl"]),
    ("agpl", "under the terms of the gnu affero general public license", ["affero general public license"]),
    ("agpl", "agpl", ["agpl"]),
    ("mpl", "subject to the terms of the mozilla public license", ["mozilla public license"]),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license v 2"]),
    ("mpl-2.0", "mozilla public license version 2 0", ["mozilla public license version 2"]),
    ("mpl-2.0", "mozilla public license 2 0", ["mozilla public license 2"]),
    ("mpl-2.0", "mpl 2 0", ["mpl 2 0"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
    ("cc-by-nd", "licensed under cc by nd 4 0", ["cc by nd"]),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international license", ["creative commons attribution noderivatives"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["creative commons attribution"]),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", ["cc0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software"]),
    ("unlicense", "released under the unlicense", ["the unlicense"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ["permission to use copy modify"]),
    ("isc", "released under the isc license", ["isc license"]),
]
