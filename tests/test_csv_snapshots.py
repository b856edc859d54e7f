"""Reading exported snapshot CSV files of two formats (rows made up for the test)."""

from __future__ import annotations

import os
import tempfile

from adrank.sources.snapshots import read_snapshot_csv

NEW = ('title,url,salary,date,company,description,raw_description,search_url,depth\n'
       'Data Lead,https://jobs.example.net/job/a,"$1 - $2 a year",3 days ago,A Co,"line one\nline two, with comma",'
       '"[\'<div class=""summary"">x</div>\']",https://jobs.example.net/j?q=x,1\n'
       'title,url,salary,date,company,description,raw_description,search_url,depth\n'
       'Dev,https://jobs.example.net/job/b,,Today,B Co,short,[],https://jobs.example.net/j?q=x,2\n')
OLD = ('title,url,salary,date,company,description,raw_description,download_latency,download_slot\n'
       'Old Ad,https://jobs.example.net/job/c,,1 days ago,C Co,old text,[],0.5,jobs.example.net\n')


def test_read_two_formats(spark):
    d = tempfile.mkdtemp(prefix="csv-snap-")
    paths = []
    for name, body in [("scrape-2025-02-01.csv", NEW), ("scrape-2025-01-01.csv", OLD), ("scrape-2025-03-01.csv", "")]:
        p = os.path.join(d, name)
        with open(p, "w") as f:
            f.write(body)
        paths.append(p)
    df = read_snapshot_csv(spark, paths, "t")
    rows = sorted(df.collect(), key=lambda r: (r["scraped_file"], r["row_idx"]))
    old = [r for r in rows if r["scraped_file"].endswith("2025-01-01.csv")]
    new = [r for r in rows if r["scraped_file"].endswith("2025-02-01.csv")]
    assert len(old) == 1 and old[0]["depth"] is None and old[0]["search_url"] is None
    assert [r["row_idx"] for r in new] == [0, 1, 2]
    assert new[0]["description"] == "line one\nline two, with comma"
    assert new[1]["url"] == "url"  # the repeated header line is a line until cleaning drops it
    assert new[2]["depth"] == 2
    assert set(df.columns) >= {"task", "scraped_file", "row_idx", "title", "url", "depth"}
