"""Shared building blocks of the DuckDB reference SQL that tests compare queries with.

Each query module keeps its own reference SQL as a top-level constant next to its code;
the common table expressions below state the table-level rules once: one row per snapshot
line (copies and header lines removed), the crawl date, the task's relevance date, the
relevant lines and each task's url-unique ads.
"""

LINES_CTE = r"""
lines AS (
  SELECT DISTINCT ON (scraped_file, row_idx)
    task, scraped_file, row_idx, title, url, salary, date, company, description, raw_description,
    search_url, depth,
    CAST(try_strptime(regexp_extract(scraped_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d') AS DATE)
      AS crawl_date
  FROM ad_snapshots
  WHERE NOT coalesce(url = 'url' AND title = 'title', false)
),
tasks AS (
  SELECT task, search_urls,
    coalesce(CAST(try_strptime(past_scrapes_relevance_date, '%Y-%m-%d') AS DATE), DATE '2000-01-01') AS relevance_date
  FROM search_tasks
),
relevant AS (
  SELECT l.* FROM lines l JOIN tasks t ON l.task = t.task WHERE l.crawl_date >= t.relevance_date
),
task_ads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY task, url ORDER BY scraped_file DESC, row_idx DESC) AS rn
    FROM relevant WHERE description IS NOT NULL)
  WHERE rn = 1
),
latest AS (
  SELECT task, max(scraped_file) AS scraped_file FROM relevant GROUP BY task
),
file_flags AS (
  SELECT scraped_file, bool_or(depth IS NOT NULL) AS has_depth, bool_or(search_url IS NOT NULL) AS has_search
  FROM lines GROUP BY scraped_file
),
depth_ranks AS (
  SELECT scraped_file, depth,
    (count(*) OVER (PARTITION BY scraped_file) - row_number() OVER (PARTITION BY scraped_file ORDER BY depth) + 1.0)
      / count(*) OVER (PARTITION BY scraped_file) AS r
  FROM (SELECT DISTINCT scraped_file, depth FROM lines WHERE depth IS NOT NULL)
),
position_ranks AS (
  SELECT l.scraped_file, l.row_idx,
    row_number() OVER (PARTITION BY l.scraped_file, g ORDER BY l.row_idx DESC) * 1.0
      / count(*) OVER (PARTITION BY l.scraped_file, g) AS r
  FROM (SELECT l.*, CASE WHEN f.has_search THEN l.search_url ELSE '' END AS g
        FROM lines l JOIN file_flags f ON l.scraped_file = f.scraped_file WHERE NOT f.has_depth) l
  WHERE g IS NOT NULL
),
ranked_lines AS (
  SELECT l.*, CASE WHEN f.has_depth THEN d.r ELSE p.r END AS scrape_order_rank
  FROM lines l JOIN file_flags f ON l.scraped_file = f.scraped_file
  LEFT JOIN depth_ranks d ON l.scraped_file = d.scraped_file AND l.depth = d.depth
  LEFT JOIN position_ranks p ON l.scraped_file = p.scraped_file AND l.row_idx = p.row_idx
)
"""


def with_lines(body: str) -> str:
    return "WITH " + LINES_CTE.strip() + "\n" + body
