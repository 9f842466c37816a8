"""Hand-made patients for the cohort steps.

The rows are made up for the tests; each patient pins down one rule
(baseline tiers, prior-drug ties, hidden stops, switches, follow-up rules).
"""

from __future__ import annotations

import datetime as dt

VISITS_CSV = """\
visit_seq,id,visitdate,indexn,index_total
1,1,2019-12-01,1,6
2,1,2020-01-15,2,6
3,1,2020-06-01,3,6
4,1,2020-07-20,4,6
5,1,2020-09-01,5,6
6,1,2021-01-10,6,6
7,2,2020-03-10,1,4
8,2,2020-03-20,2,4
9,2,2020-09-09,3,4
10,2,2020-09-19,4,4
11,3,2020-02-29,1,5
12,3,2020-03-31,2,5
13,3,2020-06-15,3,5
14,3,2020-09-01,4,5
15,3,2020-11-01,5,5
16,4,2020-01-01,1,3
17,4,2021-12-31,2,3
18,4,2022-07-02,3,3
19,5,2019-12-31,1,2
20,5,2020-08-01,2,2
21,6,2020-01-15,1,3
22,6,2020-05-01,2,3
23,6,2020-07-16,3,3
24,7,2020-01-15,1,4
25,7,2020-06-01,2,4
26,7,2020-06-01,3,4
27,7,2020-07-16,4,4
28,8,2020-01-15,1,1
"""

DRUG_CSV = """\
drug_seq,id,generic_key,drug_category,init_generic,generic_start_date,generic_stop_date,reason_1,reason_2
1,1,beta,250,1,2019-03-01,,10,1
2,1,beta,250,0,2019-03-01,2019-11-01,,2
3,1,conv,100,1,2019-12-01,,,
4,1,alpha,250,1,2020-01-15,2020-07-01,3,
5,1, Alpha ,250,0,2020-07-05,,,
6,1,gamma,390,1,2020-08-15,,,
7,2,gamma,390,1,2019-06-01,,4,
8,2,beta,250,1,2019-06-01,,13,
9,2,alpha,250,1,2020-03-15,,,
10,3,alpha,250,1,2020-03-01,2020-11-15,5,
11,4,alpha,250,1,2020-07-02,,,
12,4,alpha,250,1,2021-05-01,,,
13,5,alpha,250,1,2020-07-02,,,
14,6,alpha,250,0,2018-01-01,2018-06-01,7,
15,6,alpha,250,1,2020-01-15,,,
16,6,beta,250,1,2020-01-15,,,
17,7,alpha,250,1,2020-01-15,2020-06-01,,
18,7,alpha,250,0,2020-01-15,2020-06-01,14,
19,7,gamma,390,1,2020-06-01,,,
20,7,beta,250,1,2020-06-01,,,
21,8,beta,250,1,2020-01-15,,,
"""

EXPECTED_CSV = """\
id,visitdate,indexn,init_date,base_visit,base_prev_generic,base_prev_reason_1,base_prev_reason_2,has_stop,cumstop,first_stop_date,stop_reason_1,first_switch,switchname,switch_start_date,cumswitch,fu_days,fu_grp
1,2020-01-15,2,2020-01-15,2020-01-15,beta,10,2,0,0,,,0,,,0,0,
1,2020-06-01,3,2020-01-15,2020-01-15,beta,10,2,0,0,,,0,,,0,138,
1,2020-07-20,4,2020-01-15,2020-01-15,beta,10,2,1,1,2020-07-01,3,0,,,0,187,6
1,2020-09-01,5,2020-01-15,2020-01-15,beta,10,2,0,1,2020-07-01,3,1,gamma,2020-08-15,1,230,
1,2021-01-10,6,2020-01-15,2020-01-15,beta,10,2,0,1,2020-07-01,3,0,gamma,2020-08-15,1,361,12
2,2020-03-20,2,2020-03-15,2020-03-20,beta,13,,0,0,,,0,,,0,5,
2,2020-09-09,3,2020-03-15,2020-03-20,beta,13,,0,0,,,0,,,0,178,
2,2020-09-19,4,2020-03-15,2020-03-20,beta,13,,0,0,,,0,,,0,188,6
3,2020-03-31,2,2020-03-01,2020-03-31,,,,0,0,,,0,,,0,30,
3,2020-06-15,3,2020-03-01,2020-03-31,,,,0,0,,,0,,,0,106,
3,2020-09-01,4,2020-03-01,2020-03-31,,,,0,0,,,0,,,0,184,6
3,2020-11-01,5,2020-03-01,2020-03-31,,,,0,0,,,0,,,0,245,
4,2020-01-01,1,2020-07-02,2020-01-01,,,,0,0,,,0,,,0,-183,
4,2021-12-31,2,2020-07-02,2020-01-01,,,,0,0,,,0,,,0,547,18
4,2022-07-02,3,2020-07-02,2020-01-01,,,,0,0,,,0,,,0,730,24
6,2020-01-15,1,2020-01-15,2020-01-15,alpha,7,,1,1,2018-06-01,7,1,beta,2020-01-15,1,0,
6,2020-05-01,2,2020-01-15,2020-01-15,alpha,7,,0,1,2018-06-01,7,0,beta,2020-01-15,1,107,6
6,2020-07-16,3,2020-01-15,2020-01-15,alpha,7,,0,1,2018-06-01,7,0,beta,2020-01-15,1,183,
7,2020-01-15,1,2020-01-15,2020-01-15,,,,0,0,,,0,,,0,0,
7,2020-06-01,2,2020-01-15,2020-01-15,,,,1,1,2020-06-01,,1,beta,2020-06-01,1,138,6
7,2020-06-01,3,2020-01-15,2020-01-15,,,,1,1,2020-06-01,,1,beta,2020-06-01,1,138,
7,2020-07-16,4,2020-01-15,2020-01-15,,,,0,1,2020-06-01,,0,beta,2020-06-01,1,183,
"""

_INT = {"visit_seq", "id", "indexn", "index_total", "drug_seq", "drug_category", "init_generic",
        "reason_1", "reason_2", "reason_3", "base_prev_reason_1", "base_prev_reason_2",
        "has_stop", "cumstop", "stop_reason_1", "first_switch", "cumswitch", "fu_days", "fu_grp"}
_DATE = {"visitdate", "generic_start_date", "generic_stop_date", "init_date", "base_visit",
         "first_stop_date", "switch_start_date"}


def parse_csv(text: str) -> list[dict]:
    lines = text.strip("\n").split("\n")
    header = lines[0].split(",")
    rows = []
    for line in lines[1:]:
        row = {}
        for name, raw in zip(header, line.split(","), strict=True):
            if raw == "":
                row[name] = None
            elif name in _INT:
                row[name] = int(raw)
            elif name in _DATE:
                row[name] = dt.date.fromisoformat(raw)
            else:
                row[name] = raw
        rows.append(row)
    return rows
