"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the ten tables, registered as
views under their own names, for the default run date.  The SQL is written
independently of the Spark plans -- the track fill, for instance, is an
``ASOF JOIN`` from every live frame to the latest effective keyframe rather
than a span expansion -- so tests comparing the two catch plan mistakes.
"""

from __future__ import annotations

# Default run date of the jobs (must agree with exports.DEFAULT_RUN_DATE).
RUN_DAY = "2024-07-15"
NEXT_DAY = "2024-07-16"
PREVIOUS_DAY = "2024-07-14"

_TRIM = r"regexp_replace(tok, '^\s+|\s+$', '', 'g')"

DELETED_CTE = f"""
deleted AS (
  SELECT DISTINCT d.id AS data_id, TRY_CAST({_TRIM} AS INTEGER) AS frame
  FROM engine_data d, unnest(string_split(d.deleted_frames, ',')) AS u(tok)
  WHERE regexp_full_match({_TRIM}, '[0-9]+') AND TRY_CAST({_TRIM} AS INTEGER) IS NOT NULL
)"""

CTX_CTE = """
ctx AS (
  SELECT j.id AS job_id, j.segment_id, s.task_id, t.project_id, t.data_id,
         s.start_frame, s.stop_frame, j.stage, j.updated_date
  FROM engine_job j
  JOIN engine_segment s ON s.id = j.segment_id
  JOIN engine_task t ON t.id = s.task_id
)"""


def _export_ctes(job_filter: str) -> str:
    """CTEs ending in ``lineage`` for the resolvable jobs matching ``job_filter``."""
    return f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
sel AS (
  SELECT * FROM ctx WHERE {job_filter}
),
live AS (
  SELECT c.job_id, c.data_id, CAST(f.frame AS INTEGER) AS frame
  FROM sel c, unnest(range(c.start_frame, c.stop_frame + 1)) AS f(frame)
  WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = f.frame)
),
eff AS (SELECT track_id, frame FROM engine_trackedshape WHERE outside IS NOT NULL GROUP BY ALL),
vis AS (SELECT DISTINCT track_id, frame, points FROM engine_trackedshape WHERE outside = false),
trk AS (
  SELECT tr.id AS track_id, tr.job_id, l.name AS class
  FROM engine_labeledtrack tr JOIN engine_label l ON l.id = tr.label_id
),
tf AS (
  SELECT lv.job_id, lv.data_id, lv.frame, trk.track_id, trk.class
  FROM live lv JOIN trk ON trk.job_id = lv.job_id
),
st AS (
  SELECT tf.*, eff.frame AS g
  FROM tf ASOF JOIN eff ON tf.track_id = eff.track_id AND tf.frame >= eff.frame
),
track_rows AS (
  SELECT st.job_id, st.frame, 'track' AS kind, st.track_id, i.path AS file_name, st.class, v.points
  FROM st
  JOIN vis v ON v.track_id = st.track_id AND v.frame = st.g
  JOIN engine_image i ON i.data_id = st.data_id AND i.frame = st.frame
),
shape_rows AS (
  SELECT c.job_id, sh.frame, 'shape' AS kind, CAST(NULL AS BIGINT) AS track_id,
         i.path AS file_name, l.name AS class, sh.points
  FROM engine_labeledshape sh
  JOIN sel c ON c.job_id = sh.job_id
  JOIN engine_label l ON l.id = sh.label_id
  JOIN engine_image i ON i.data_id = c.data_id AND i.frame = sh.frame
  WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = sh.frame)
),
lineage AS (
  SELECT r.job_id, c.project_id, c.stage, r.frame, r.kind, r.track_id, r.file_name, r.class, r.points
  FROM (SELECT * FROM shape_rows UNION ALL SELECT * FROM track_rows) r
  JOIN sel c ON c.job_id = r.job_id
)"""


_IN_PROJECTS = "project_id IN (32, 34) AND project_id IN (SELECT id FROM engine_project)"
_ACCEPTED = _IN_PROJECTS + " AND stage = 'acceptance'"
_ANY = _IN_PROJECTS
_PREVIOUS_DAY = (
    _ACCEPTED
    + f" AND updated_date >= TIMESTAMPTZ '{PREVIOUS_DAY} 00:00:00+00'"
    + f" AND updated_date < TIMESTAMPTZ '{RUN_DAY} 00:00:00+00'"
)

EXPORT_VALIDATED_SQL = _export_ctes(_ACCEPTED) + "\nSELECT file_name, class, points FROM lineage"
EXPORT_ALL_SQL = _export_ctes(_ANY) + "\nSELECT file_name, class, points FROM lineage"
EXPORT_VALIDATED_INCREMENTAL_SQL = (
    _export_ctes(_PREVIOUS_DAY) + "\nSELECT file_name, class, points FROM lineage"
)
EXPORT_WITH_LINEAGE_SQL = _export_ctes(_ANY) + "\nSELECT * FROM lineage"
STREAM_ACCEPTED_EXPORT_SQL = (
    _export_ctes(_ACCEPTED) + "\nSELECT job_id, file_name, class, points FROM lineage"
)
DAILY_EXPORT_RUN_SQL = (
    _export_ctes(_ANY)
    + """
SELECT 'validated' AS output, count(*) FILTER (WHERE stage = 'acceptance') AS rows FROM lineage
UNION ALL
SELECT 'all' AS output, count(*) AS rows FROM lineage"""
)
CLASS_COUNTS_SQL = (
    _export_ctes(_ANY)
    + """
SELECT project_id, class, kind, count(*) AS rows, count(DISTINCT file_name) AS images
FROM lineage GROUP BY ALL"""
)
IMAGES_PER_CLASS_SQL = (
    _export_ctes(_ACCEPTED)
    + """
SELECT class, count(DISTINCT file_name) AS images, count(*) AS objects FROM lineage GROUP BY ALL"""
)
OBJECTS_PER_IMAGE_SQL = (
    _export_ctes(_ACCEPTED)
    + """
SELECT job_id, frame, any_value(file_name) AS file_name,
       count(*) FILTER (WHERE kind = 'shape') AS shapes,
       count(*) FILTER (WHERE kind = 'track') AS track_objects,
       count(*) AS total
FROM lineage GROUP BY job_id, frame"""
)
JOB_EXPORT_COUNTS_SQL = (
    _export_ctes(_ACCEPTED)
    + """
SELECT project_id, job_id,
       count(*) FILTER (WHERE kind = 'shape') AS shape_rows,
       count(*) FILTER (WHERE kind = 'track') AS track_rows,
       count(*) AS total_rows, count(DISTINCT file_name) AS images
FROM lineage GROUP BY project_id, job_id"""
)
UNLABELED_LIVE_FRAMES_SQL = (
    _export_ctes(_ACCEPTED)
    + """
SELECT lv.job_id, lv.frame, i.path AS file_name
FROM live lv JOIN engine_image i ON i.data_id = lv.data_id AND i.frame = lv.frame
WHERE NOT EXISTS (SELECT 1 FROM lineage x WHERE x.job_id = lv.job_id AND x.frame = lv.frame)"""
)
JOB_FRAME_COVERAGE_SQL = (
    _export_ctes(_ANY)
    + """
, per_job AS (
  SELECT c.job_id,
         (SELECT count(*) FROM live lv WHERE lv.job_id = c.job_id) AS live_frames,
         (SELECT count(DISTINCT lv.frame) FROM live lv
           WHERE lv.job_id = c.job_id
             AND EXISTS (SELECT 1 FROM lineage x WHERE x.job_id = lv.job_id AND x.frame = lv.frame)
         ) AS labelled_frames
  FROM sel c
)
SELECT job_id, live_frames, labelled_frames,
       CASE WHEN live_frames > 0 THEN labelled_frames / live_frames END AS coverage
FROM per_job"""
)
DAILY_EXPORT_BACKFILL_SQL = (
    _export_ctes(_ACCEPTED + " AND updated_date IS NOT NULL")
    + """
SELECT CAST(timezone('UTC', c.updated_date) AS DATE) + 1 AS run_date, x.file_name, x.class, x.points
FROM lineage x JOIN sel c ON c.job_id = x.job_id"""
)

FILL_TRACKS_SQL = (
    _export_ctes("TRUE") + "\nSELECT job_id, track_id, frame, file_name, class, points FROM track_rows"
)

EXPORT_RAW_SQL = f"""WITH {CTX_CTE.strip()},
sel AS (
  SELECT * FROM ctx
  WHERE stage = 'acceptance' AND updated_date < TIMESTAMPTZ '{NEXT_DAY} 00:00:00+00'
)
SELECT i.path AS file_name, l.name AS class, sh.points
FROM engine_labeledshape sh JOIN sel c ON c.job_id = sh.job_id
JOIN engine_label l ON l.id = sh.label_id
JOIN engine_image i ON i.data_id = c.data_id AND i.frame = sh.frame
UNION ALL
SELECT i.path, l.name, k.points
FROM engine_trackedshape k JOIN engine_labeledtrack tr ON tr.id = k.track_id
JOIN sel c ON c.job_id = tr.job_id
JOIN engine_label l ON l.id = tr.label_id
JOIN engine_image i ON i.data_id = c.data_id AND i.frame = k.frame"""

SHAPE_LABELS_SQL = f"""WITH {CTX_CTE.strip()}
SELECT c.job_id, sh.frame, i.path AS file_name, l.name AS class, sh.points
FROM engine_labeledshape sh JOIN ctx c ON c.job_id = sh.job_id
JOIN engine_label l ON l.id = sh.label_id
JOIN engine_image i ON i.data_id = c.data_id AND i.frame = sh.frame"""

TRACK_KEYFRAMES_SQL = f"""WITH {CTX_CTE.strip()}
SELECT c.job_id, k.track_id, k.frame, i.path AS file_name, l.name AS class, k.points, k.outside
FROM engine_trackedshape k JOIN engine_labeledtrack tr ON tr.id = k.track_id
JOIN ctx c ON c.job_id = tr.job_id
JOIN engine_label l ON l.id = tr.label_id
JOIN engine_image i ON i.data_id = c.data_id AND i.frame = k.frame"""

JOBS_IN_PROJECTS_SQL = f"""WITH {CTX_CTE.strip()}
SELECT job_id, project_id FROM ctx
WHERE project_id IN (32, 34) AND project_id IN (SELECT id FROM engine_project)"""

# Timestamps are returned as UTC wall-clock values without a zone, as Spark returns them.
_UPDATED = "timezone('UTC', updated_date) AS updated_date"

ACCEPTED_JOBS_SQL = f"SELECT id AS job_id, {_UPDATED} FROM engine_job WHERE stage = 'acceptance'"

JOBS_UPDATED_THROUGH_SQL = f"""SELECT id AS job_id, stage, {_UPDATED} FROM engine_job
WHERE updated_date < TIMESTAMPTZ '{NEXT_DAY} 00:00:00+00'"""

JOBS_UPDATED_PREVIOUS_DAY_SQL = f"""SELECT id AS job_id, stage, {_UPDATED} FROM engine_job
WHERE updated_date >= TIMESTAMPTZ '{PREVIOUS_DAY} 00:00:00+00'
  AND updated_date < TIMESTAMPTZ '{RUN_DAY} 00:00:00+00'"""

JOB_CONTEXT_SQL = f"""WITH {CTX_CTE.strip()}
SELECT job_id, segment_id, task_id, project_id, data_id, start_frame, stop_frame FROM ctx"""

DELETED_FRAMES_SQL = f"WITH {DELETED_CTE.strip()}\nSELECT data_id, frame FROM deleted"

JOB_FRAME_BOUNDS_SQL = """SELECT j.id AS job_id, s.start_frame, s.stop_frame
FROM engine_job j JOIN engine_segment s ON s.id = j.segment_id"""

_LIVE_ALL = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
live AS (
  SELECT c.job_id, c.data_id, CAST(f.frame AS INTEGER) AS frame
  FROM ctx c, unnest(range(c.start_frame, c.stop_frame + 1)) AS f(frame)
  WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = f.frame)
)"""

JOB_LIVE_FRAMES_SQL = _LIVE_ALL + "\nSELECT job_id, frame FROM live"

PREVIOUS_LIVE_FRAME_SQL = (
    _LIVE_ALL
    + "\nSELECT job_id, frame, lag(frame) OVER (PARTITION BY job_id ORDER BY frame) AS previous_frame FROM live"
)

JOB_FRAME_PATHS_SQL = f"""WITH {CTX_CTE.strip()}
SELECT c.job_id, i.frame, i.path AS file_name
FROM ctx c JOIN engine_image i ON i.data_id = c.data_id
WHERE i.frame BETWEEN c.start_frame AND c.stop_frame"""

LINK_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS link,
       count(*) FILTER (WHERE s.{column} IS NOT NULL
                        AND s.{column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS bad_rows,
       count(*) FILTER (WHERE s.{column} IS NULL) AS null_rows
FROM {table} s"""
    for table, column, target, key in (
        ("engine_task", "project_id", "engine_project", "id"),
        ("engine_task", "data_id", "engine_data", "id"),
        ("engine_segment", "task_id", "engine_task", "id"),
        ("engine_job", "segment_id", "engine_segment", "id"),
        ("engine_labeledshape", "job_id", "engine_job", "id"),
        ("engine_labeledshape", "label_id", "engine_label", "id"),
        ("engine_labeledtrack", "job_id", "engine_job", "id"),
        ("engine_labeledtrack", "label_id", "engine_label", "id"),
        ("engine_trackedshape", "track_id", "engine_labeledtrack", "id"),
    )
)

QUARANTINE_UNRESOLVABLE_ANNOTATIONS_SQL = """WITH a AS (
  SELECT 'shape' AS kind, TRUE AS has_track, job_id, label_id, frame FROM engine_labeledshape
  UNION ALL
  SELECT 'keyframe', tr.id IS NOT NULL, tr.job_id, tr.label_id, k.frame
  FROM engine_trackedshape k LEFT JOIN engine_labeledtrack tr ON tr.id = k.track_id
),
r AS (
  SELECT a.kind, a.job_id, a.frame,
    CASE WHEN NOT a.has_track THEN 'no_track'
         WHEN j.id IS NULL THEN 'no_job'
         WHEN s.id IS NULL THEN 'no_segment'
         WHEN t.id IS NULL THEN 'no_task'
         WHEN NOT EXISTS (SELECT 1 FROM engine_label l WHERE l.id = a.label_id) THEN 'no_label'
         WHEN NOT EXISTS (SELECT 1 FROM engine_image i WHERE i.data_id = t.data_id AND i.frame = a.frame)
           THEN 'no_image'
    END AS reason
  FROM a
  LEFT JOIN engine_job j ON j.id = a.job_id
  LEFT JOIN engine_segment s ON s.id = j.segment_id
  LEFT JOIN engine_task t ON t.id = s.task_id
)
SELECT kind, job_id, frame, reason FROM r WHERE reason IS NOT NULL"""

ANNOTATIONS_ON_DELETED_FRAMES_SQL = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()}
SELECT 'shape' AS kind, sh.job_id, CAST(NULL AS BIGINT) AS track_id, sh.frame
FROM engine_labeledshape sh JOIN ctx c ON c.job_id = sh.job_id
JOIN deleted d ON d.data_id = c.data_id AND d.frame = sh.frame
UNION ALL
SELECT 'keyframe', tr.job_id, k.track_id, k.frame
FROM engine_trackedshape k JOIN engine_labeledtrack tr ON tr.id = k.track_id
JOIN ctx c ON c.job_id = tr.job_id
JOIN deleted d ON d.data_id = c.data_id AND d.frame = k.frame"""

SHAPES_OUTSIDE_SEGMENT_SQL = """SELECT sh.job_id, sh.frame, s.start_frame, s.stop_frame
FROM engine_labeledshape sh JOIN engine_job j ON j.id = sh.job_id
JOIN engine_segment s ON s.id = j.segment_id
WHERE sh.frame < s.start_frame OR sh.frame > s.stop_frame"""

REPEATED_SHAPES_SQL = """SELECT job_id, label_id, frame, points, count(*) AS copies
FROM engine_labeledshape
GROUP BY job_id, label_id, frame, type, occluded, z_order, points, source
HAVING count(*) > 1"""

CONFLICTING_KEYFRAMES_SQL = """SELECT track_id, frame, count(*) AS rows,
       count(DISTINCT points) AS distinct_points,
       count(DISTINCT coalesce(CAST(outside AS VARCHAR), 'null')) AS distinct_outside
FROM engine_trackedshape GROUP BY track_id, frame HAVING count(*) >= 2"""

UNKNOWN_STAGE_VALUES_SQL = """SELECT stage, count(*) AS jobs FROM engine_job
WHERE stage IS NULL OR stage NOT IN ('annotation', 'validation', 'acceptance')
GROUP BY stage"""

KEYFRAMES_BY_FRAME_SQL = """SELECT tr.job_id, k.frame, list_sort(list(k.track_id)) AS track_ids,
       count(*) AS keyframe_rows, count(*) FILTER (WHERE k.outside) AS outside_rows
FROM engine_trackedshape k JOIN engine_labeledtrack tr ON tr.id = k.track_id
GROUP BY tr.job_id, k.frame"""

KEYFRAMES_OFF_LIVE_FRAMES_SQL = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
r AS (
  SELECT tr.job_id, k.track_id, k.frame, k.outside,
    CASE WHEN k.frame < c.start_frame THEN 'before'
         WHEN k.frame > c.stop_frame THEN 'after'
         WHEN EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = k.frame)
           THEN 'deleted'
    END AS reason
  FROM engine_trackedshape k JOIN engine_labeledtrack tr ON tr.id = k.track_id
  JOIN ctx c ON c.job_id = tr.job_id
)
SELECT * FROM r WHERE reason IS NOT NULL"""

JOB_SEGMENT_ID_MISMATCH_SQL = """SELECT j.id AS job_id, j.segment_id,
       s1.id IS NOT NULL AS id_is_segment,
       CASE WHEN s1.task_id = s2.task_id THEN TRUE END AS same_task
FROM engine_job j
LEFT JOIN engine_segment s1 ON s1.id = j.id
LEFT JOIN engine_segment s2 ON s2.id = j.segment_id
WHERE j.id <> j.segment_id"""

DAILY_JOB_UPDATES_SQL = """SELECT CAST(timezone('UTC', updated_date) AS DATE) AS day, stage, count(*) AS jobs
FROM engine_job WHERE updated_date IS NOT NULL GROUP BY ALL"""

STREAM_JOB_UPDATES_DAILY_SQL = DAILY_JOB_UPDATES_SQL

JOB_PROGRESS_SUMMARY_SQL = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
per_job AS (
  SELECT c.job_id, c.project_id, c.stage,
    (SELECT count(*) FROM unnest(range(c.start_frame, c.stop_frame + 1)) AS f(frame)
      WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = f.frame)
    ) AS live_frames,
    (SELECT count(*) FROM engine_labeledshape sh WHERE sh.job_id = c.job_id) AS shapes,
    (SELECT count(*) FROM engine_labeledtrack tr WHERE tr.job_id = c.job_id) AS tracks
  FROM ctx c
)
SELECT project_id, stage, count(*) AS jobs, sum(live_frames) AS live_frames,
       sum(shapes) AS shapes, sum(tracks) AS tracks
FROM per_job GROUP BY project_id, stage"""

_STATES_ALL = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
seg AS (
  SELECT j.id AS job_id, s.start_frame, s.stop_frame
  FROM engine_job j JOIN engine_segment s ON s.id = j.segment_id
),
trk AS (SELECT tr.id AS track_id, tr.job_id FROM engine_labeledtrack tr),
eff AS (
  SELECT track_id, frame, bool_or(NOT outside) AS visible
  FROM engine_trackedshape WHERE outside IS NOT NULL GROUP BY ALL
)"""

TRACKS_ENTERING_SEGMENT_SQL = (
    _STATES_ALL
    + """
, at_start AS (
  SELECT t.job_id, t.track_id, s.start_frame,
         (SELECT max(e.frame) FROM eff e WHERE e.track_id = t.track_id AND e.frame < s.start_frame) AS seed_frame,
         EXISTS (SELECT 1 FROM eff e WHERE e.track_id = t.track_id AND e.frame = s.start_frame) AS on_start
  FROM trk t JOIN seg s ON s.job_id = t.job_id
)
SELECT a.job_id, a.track_id, a.seed_frame, a.start_frame
FROM at_start a JOIN eff e ON e.track_id = a.track_id AND e.frame = a.seed_frame
WHERE NOT a.on_start AND e.visible"""
)

TRACK_SPANS_SQL = (
    _STATES_ALL
    + """
, frames AS (
  SELECT t.job_id, t.track_id, CAST(f.frame AS INTEGER) AS frame
  FROM trk t JOIN seg s ON s.job_id = t.job_id, unnest(range(s.start_frame, s.stop_frame + 1)) AS f(frame)
),
vis AS (
  SELECT fr.job_id, fr.track_id, fr.frame
  FROM frames fr ASOF JOIN eff e ON fr.track_id = e.track_id AND fr.frame >= e.frame
  WHERE e.visible
),
runs AS (SELECT *, frame - row_number() OVER (PARTITION BY track_id ORDER BY frame) AS grp FROM vis)
SELECT job_id, track_id, min(frame) AS span_start, max(frame) AS span_end
FROM runs GROUP BY job_id, track_id, grp"""
)

_VISIBLE_LIVE = f"""WITH {DELETED_CTE.strip()},
{CTX_CTE.strip()},
live AS (
  SELECT c.job_id, c.data_id, CAST(f.frame AS INTEGER) AS frame
  FROM ctx c, unnest(range(c.start_frame, c.stop_frame + 1)) AS f(frame)
  WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.data_id = c.data_id AND d.frame = f.frame)
),
trk AS (
  SELECT tr.id AS track_id, tr.job_id
  FROM engine_labeledtrack tr JOIN engine_label l ON l.id = tr.label_id
),
eff AS (
  SELECT track_id, frame, bool_or(NOT outside) AS visible
  FROM engine_trackedshape WHERE outside IS NOT NULL GROUP BY ALL
),
tf AS (
  SELECT lv.job_id, lv.frame, t.track_id FROM live lv JOIN trk t ON t.job_id = lv.job_id
),
vis AS (
  SELECT tf.job_id, tf.track_id, tf.frame, e.frame AS g
  FROM tf ASOF JOIN eff e ON tf.track_id = e.track_id AND tf.frame >= e.frame
  WHERE e.visible
)"""

TRACK_LENGTH_STATS_SQL = (
    _VISIBLE_LIVE
    + """
SELECT t.job_id, t.track_id,
       (SELECT count(*) FROM engine_trackedshape k WHERE k.track_id = t.track_id) AS keyframes,
       (SELECT count(*) FROM vis v WHERE v.track_id = t.track_id) AS visible_frames,
       (SELECT min(frame) FROM vis v WHERE v.track_id = t.track_id) AS first_frame,
       (SELECT max(frame) FROM vis v WHERE v.track_id = t.track_id) AS last_frame
FROM trk t JOIN ctx c ON c.job_id = t.job_id"""
)

TRACK_CHANGES_SQL = (
    _VISIBLE_LIVE
    + """
, pairs AS (
  SELECT job_id, frame, lag(frame) OVER (PARTITION BY job_id ORDER BY frame) AS previous_frame FROM live
),
cand AS (
  SELECT p.job_id, p.frame, p.previous_frame, v.track_id
  FROM pairs p JOIN vis v ON v.job_id = p.job_id AND v.frame IN (p.frame, p.previous_frame)
  WHERE p.previous_frame IS NOT NULL
  GROUP BY ALL
)
SELECT c.job_id, c.frame, c.track_id,
  CASE WHEN vp.track_id IS NULL THEN 'new'
       WHEN vf.track_id IS NULL THEN 'ended'
       WHEN vf.g = vf.frame THEN 'updated'
       ELSE 'carried' END AS change
FROM cand c
LEFT JOIN vis vp ON vp.job_id = c.job_id AND vp.track_id = c.track_id AND vp.frame = c.previous_frame
LEFT JOIN vis vf ON vf.job_id = c.job_id AND vf.track_id = c.track_id AND vf.frame = c.frame"""
)

_INDEX_ORDER = (
    "job_id NULLS FIRST, kind NULLS FIRST, frame NULLS FIRST, track_id NULLS FIRST, "
    "class NULLS FIRST, points NULLS FIRST"
)

# Rows tied on every sort key are identical, so the numbered bag is fixed.
EXPORT_ROW_INDEX_SQL = (
    _export_ctes(_ANY)
    + f"""
SELECT row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1 AS row_index, file_name, class, points
FROM lineage"""
)

# Delimited files read back: empty strings and NULLs both come back as NULL.
WRITE_DATED_CSV_SQL = (
    _export_ctes(_ACCEPTED)
    + f"""
SELECT row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1 AS row_index,
       nullif(file_name, '') AS file_name, nullif(class, '') AS class, nullif(points, '') AS points
FROM lineage"""
)
WRITE_SNAPSHOT_CSV_SQL = (
    _export_ctes(_ANY)
    + f"""
SELECT row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1 AS row_index,
       nullif(file_name, '') AS file_name, nullif(class, '') AS class, nullif(points, '') AS points
FROM lineage"""
)
REGISTER_EXPORT_TABLES_SQL = (
    _export_ctes(_ANY)
    + f"""
SELECT 'labels' AS table_name,
       row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1 AS row_index,
       nullif(file_name, '') AS file_name, nullif(class, '') AS class, nullif(points, '') AS points
FROM lineage WHERE stage = 'acceptance'
UNION ALL
SELECT 'unvalid', row_number() OVER (ORDER BY {_INDEX_ORDER}) - 1,
       nullif(file_name, ''), nullif(class, ''), nullif(points, '')
FROM lineage"""
)

SNAPSHOT_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "engine_project", "engine_label", "engine_task", "engine_data", "engine_image",
        "engine_segment", "engine_job", "engine_labeledshape", "engine_labeledtrack",
        "engine_trackedshape",
    )
)

MALFORMED_DELETED_FRAMES_SQL = """WITH toks AS (
  SELECT id AS data_id, size, deleted_frames,
         unnest(string_split(deleted_frames, ',')) AS tok,
         generate_subscripts(string_split(deleted_frames, ','), 1) AS pos
  FROM engine_data WHERE deleted_frames IS NOT NULL AND deleted_frames <> ''
),
marked AS (
  SELECT *, coalesce(regexp_full_match(tok, '0|[1-9][0-9]*') AND TRY_CAST(tok AS BIGINT) < size, FALSE) AS clean,
         row_number() OVER (PARTITION BY data_id, tok ORDER BY pos) AS occurrence
  FROM toks
)
SELECT data_id, any_value(deleted_frames) AS deleted_frames,
       list(tok ORDER BY CASE WHEN clean THEN 1 ELSE 0 END, pos) AS bad_tokens
FROM marked WHERE NOT clean OR occurrence > 1
GROUP BY data_id"""

REVIEW_TURNAROUND_SQL = """
WITH changes AS (
  SELECT DISTINCT c.id, c.job_id, t.project_id, c.stage, c.updated_date AS changed,
         list_position(['annotation', 'validation', 'acceptance'], c.stage) AS progress
  FROM engine_jobchange c
  JOIN engine_job j ON j.id = c.job_id
  JOIN engine_segment s ON s.id = j.segment_id
  JOIN engine_task t ON t.id = s.task_id
  WHERE c.stage IN ('annotation', 'validation', 'acceptance')
), ordered AS (
  SELECT *, lag(progress) OVER (PARTITION BY job_id ORDER BY changed, id) AS before FROM changes
), jobs AS (
  SELECT project_id, job_id, bool_or(coalesce(progress < before, false)) AS sent_back,
         epoch_us(min(changed)) AS first, epoch_us(min(changed) FILTER (stage = 'acceptance')) AS accepted
  FROM ordered GROUP BY project_id, job_id
)
SELECT project_id, count(*) AS jobs, count(accepted) AS accepted_jobs,
       count(*) FILTER (sent_back) AS sent_back_jobs, median((accepted - first) / 3.6e9) AS median_hours
FROM jobs GROUP BY project_id"""

# The smallest upright rectangle around "x1,y1,x2,y2,...", null unless that is an even count of numbers.
def _boxes(name: str, source: str) -> str:
    """A CTE ``name`` holding the rows of ``source`` with the sides and the area of their box."""
    number = r"\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*"
    return f"""{name}_numbers AS (
  SELECT *, string_split(points, ',') AS parts,
         CASE WHEN len(parts) % 2 = 0 AND list_aggregate([regexp_full_match(x, '{number}') FOR x IN parts], 'bool_and')
              THEN [CAST(trim(x) AS DOUBLE) FOR x IN parts] END AS numbers
  FROM {source}
), {name} AS (
  SELECT * EXCLUDE (parts, numbers),
         list_min(list_slice(numbers, 1, len(numbers), 2)) AS x_min, list_min(list_slice(numbers, 2, len(numbers), 2)) AS y_min,
         list_max(list_slice(numbers, 1, len(numbers), 2)) AS x_max, list_max(list_slice(numbers, 2, len(numbers), 2)) AS y_max,
         (x_max - x_min) * (y_max - y_min) AS area
  FROM {name}_numbers
)"""


_COMMON = (
    "greatest(0, least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min))"
    " * greatest(0, least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min))"
)
_OVERLAPPING = f"a.area > 0 AND b.area > 0 AND {_COMMON} / (a.area + b.area - {_COMMON}) >= 0.5"

ANNOTATOR_AGREEMENT_SQL = f"""{_export_ctes(_ANY)}, numbered AS (
  SELECT row_number() OVER () AS id, job_id, frame, class, points FROM lineage
), {_boxes("boxes", "numbered")}, shared AS (
  SELECT a.job_id AS job_a, b.job_id AS job_b, a.frame
  FROM live a JOIN live b ON a.data_id = b.data_id AND a.frame = b.frame AND a.job_id < b.job_id
), on_a AS (
  SELECT s.*, x.* EXCLUDE (job_id, frame) FROM shared s JOIN boxes x ON x.job_id = s.job_a AND x.frame = s.frame
), on_b AS (
  SELECT s.*, x.* EXCLUDE (job_id, frame) FROM shared s JOIN boxes x ON x.job_id = s.job_b AND x.frame = s.frame
), met AS (
  SELECT a.job_a, a.job_b, a.id AS id_a, b.id AS id_b FROM on_a a
  JOIN on_b b ON a.job_a = b.job_a AND a.job_b = b.job_b AND a.frame = b.frame AND a.class = b.class AND {_OVERLAPPING}
), counted AS (
  SELECT job_a, job_b, count(*) AS frames,
         (SELECT count(*) FROM on_a x WHERE x.job_a = s.job_a AND x.job_b = s.job_b) AS objects_a,
         (SELECT count(*) FROM on_b x WHERE x.job_a = s.job_a AND x.job_b = s.job_b) AS objects_b,
         (SELECT count(DISTINCT id_a) FROM met x WHERE x.job_a = s.job_a AND x.job_b = s.job_b) AS matched_a,
         (SELECT count(DISTINCT id_b) FROM met x WHERE x.job_a = s.job_a AND x.job_b = s.job_b) AS matched_b
  FROM shared s GROUP BY job_a, job_b
)
SELECT *, CASE WHEN objects_a + objects_b > 0 THEN (matched_a + matched_b) / (objects_a + objects_b) END AS agreement
FROM counted"""

STITCH_VIDEO_TRACKS_SQL = f"""{_export_ctes("TRUE").replace("WITH", "WITH RECURSIVE", 1)}, placed AS (
  SELECT r.*, c.data_id FROM track_rows r JOIN ctx c ON c.job_id = r.job_id
), {_boxes("boxes", "placed")}, links AS (
  SELECT DISTINCT a.track_id AS a, b.track_id AS b FROM boxes a
  JOIN boxes b ON a.data_id = b.data_id AND a.frame = b.frame AND a.class = b.class AND a.job_id != b.job_id AND {_OVERLAPPING}
), reached AS (
  SELECT DISTINCT track_id, track_id AS other FROM track_rows
  UNION
  SELECT r.track_id, l.b FROM reached r JOIN links l ON l.a = r.other
), objects AS (
  SELECT track_id, min(other) AS object_id FROM reached GROUP BY track_id
), whole AS (
  SELECT object_id, count(DISTINCT o.track_id) AS tracks, min(frame) AS first_frame, max(frame) AS last_frame
  FROM objects o JOIN track_rows r ON r.track_id = o.track_id GROUP BY object_id
)
SELECT DISTINCT o.track_id, r.job_id, object_id, tracks, first_frame, last_frame
FROM objects o JOIN whole USING (object_id) JOIN track_rows r ON r.track_id = o.track_id"""

HELD_BOX_DRIFT_SQL = f"""{_export_ctes("TRUE")}, flagged AS (
  SELECT track_id, frame, outside, points FROM engine_trackedshape WHERE outside IS NOT NULL
), {_boxes("boxes", "flagged")}, keyed AS (
  SELECT track_id, frame, min({{'x_min': x_min, 'y_min': y_min, 'x_max': x_max, 'y_max': y_max}}) AS held,
         bool_and(NOT outside AND coalesce(area, 0) > 0) AND count(DISTINCT (x_min, y_min, x_max, y_max)) = 1 AS clear
  FROM boxes GROUP BY track_id, frame
), pairs AS (
  SELECT *, lead(frame) OVER w AS to_frame, lead(held) OVER w AS next, lead(clear) OVER w AS next_clear
  FROM keyed WINDOW w AS (PARTITION BY track_id ORDER BY frame)
), shown AS (SELECT DISTINCT job_id, track_id, frame FROM track_rows), moved AS (
  SELECT s.job_id, p.track_id, p.frame AS from_frame, p.to_frame, (s.frame - p.frame) / (p.to_frame - p.frame) AS way,
         {{'x_min': held.x_min, 'y_min': held.y_min, 'x_max': held.x_max, 'y_max': held.y_max,
           'area': (held.x_max - held.x_min) * (held.y_max - held.y_min)}} AS a,
         held.x_min + way * (next.x_min - held.x_min) AS x_min, held.x_max + way * (next.x_max - held.x_max) AS x_max,
         held.y_min + way * (next.y_min - held.y_min) AS y_min, held.y_max + way * (next.y_max - held.y_max) AS y_max
  FROM pairs p JOIN shown s ON s.track_id = p.track_id AND s.frame > p.frame AND s.frame < p.to_frame
  WHERE clear AND next_clear
), fits AS (
  SELECT * EXCLUDE (a, way), {_COMMON.replace("b.", "")} AS common,
         common / (a.area + (x_max - x_min) * (y_max - y_min) - common) AS fit
  FROM moved
)
SELECT job_id, track_id, from_frame, to_frame, count(*) AS frames, avg(fit) AS mean_overlap, min(fit) AS min_overlap
FROM fits GROUP BY job_id, track_id, from_frame, to_frame"""

DETECTION_DATASET_SQL = f"""{_export_ctes(_ACCEPTED)}, {_boxes("boxes", "lineage")}, chosen AS (
  SELECT lv.data_id, lv.frame, arg_max(lv.job_id, (c.updated_date, c.job_id)) AS job_id
  FROM live lv JOIN sel c ON c.job_id = lv.job_id GROUP BY lv.data_id, lv.frame
)
SELECT c.data_id, c.frame, c.job_id, i.path AS file_name, i.width, i.height,
       coalesce(list_sort(list_distinct(list((x.class, x.x_min, x.y_min, x.x_max, x.y_max)) FILTER (x.area > 0))), []) AS objects
FROM chosen c JOIN engine_image i ON i.data_id = c.data_id AND i.frame = c.frame
LEFT JOIN boxes x ON x.job_id = c.job_id AND x.frame = c.frame GROUP BY ALL"""

# The stage of a job's latest change; rows with one id are one change.
_LATEST_STAGES = """standing AS (
  SELECT job_id, arg_max(stage, (updated_date, id)) AS latest FROM engine_jobchange GROUP BY job_id
)"""

STREAM_ACCEPTED_DATASET_SQL = f"""{_export_ctes(_ANY)}, {_LATEST_STAGES}
SELECT x.job_id, file_name, class, points FROM lineage x JOIN standing s ON s.job_id = x.job_id WHERE latest = 'acceptance'"""

# Membership looked up anew at the start of every day, then joined into runs of successive days.
DATASET_HISTORY_SQL = f"""{_export_ctes(_ANY)}, changed AS (
  SELECT DISTINCT id, job_id, stage, timezone('UTC', updated_date) AS moment FROM engine_jobchange
), days AS (
  SELECT CAST(unnest(generate_series(min(moment)::DATE, max(moment)::DATE + 2, INTERVAL 1 DAY)) AS DATE) AS day FROM changed
), standing AS (
  SELECT d.day, c.job_id, arg_max(c.stage, (c.moment, c.id)) AS stage
  FROM days d JOIN changed c ON c.moment < d.day GROUP BY d.day, c.job_id
), members AS (
  SELECT job_id, day, day - CAST(row_number() OVER (PARTITION BY job_id ORDER BY day) AS INTEGER) AS run
  FROM standing WHERE stage = 'acceptance'
), runs AS (
  SELECT job_id, min(day) AS first_date, nullif(max(day), (SELECT max(day) FROM days)) AS last_date
  FROM members GROUP BY job_id, run
)
SELECT x.job_id, file_name, class, points, first_date, last_date FROM lineage x JOIN runs r ON r.job_id = x.job_id"""

ORACLE_SQL = {
    "annotator_agreement": ANNOTATOR_AGREEMENT_SQL,
    "stitch_video_tracks": STITCH_VIDEO_TRACKS_SQL,
    "held_box_drift": HELD_BOX_DRIFT_SQL,
    "detection_dataset": DETECTION_DATASET_SQL,
    "dataset_history": DATASET_HISTORY_SQL,
    "review_turnaround": REVIEW_TURNAROUND_SQL,
    "export_validated": EXPORT_VALIDATED_SQL,
    "export_all": EXPORT_ALL_SQL,
    "export_raw": EXPORT_RAW_SQL,
    "export_validated_incremental": EXPORT_VALIDATED_INCREMENTAL_SQL,
    "export_with_lineage": EXPORT_WITH_LINEAGE_SQL,
    "daily_export_run": DAILY_EXPORT_RUN_SQL,
    "daily_export_backfill": DAILY_EXPORT_BACKFILL_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "images_per_class": IMAGES_PER_CLASS_SQL,
    "objects_per_image": OBJECTS_PER_IMAGE_SQL,
    "unlabeled_live_frames": UNLABELED_LIVE_FRAMES_SQL,
    "job_frame_coverage": JOB_FRAME_COVERAGE_SQL,
    "job_progress_summary": JOB_PROGRESS_SUMMARY_SQL,
    "fill_tracks": FILL_TRACKS_SQL,
    "shape_labels": SHAPE_LABELS_SQL,
    "track_keyframes": TRACK_KEYFRAMES_SQL,
    "jobs_in_projects": JOBS_IN_PROJECTS_SQL,
    "accepted_jobs": ACCEPTED_JOBS_SQL,
    "jobs_updated_through": JOBS_UPDATED_THROUGH_SQL,
    "jobs_updated_previous_day": JOBS_UPDATED_PREVIOUS_DAY_SQL,
    "job_context": JOB_CONTEXT_SQL,
    "deleted_frames": DELETED_FRAMES_SQL,
    "job_frame_bounds": JOB_FRAME_BOUNDS_SQL,
    "job_live_frames": JOB_LIVE_FRAMES_SQL,
    "previous_live_frame": PREVIOUS_LIVE_FRAME_SQL,
    "job_frame_paths": JOB_FRAME_PATHS_SQL,
    "link_integrity_report": LINK_INTEGRITY_REPORT_SQL,
    "quarantine_unresolvable_annotations": QUARANTINE_UNRESOLVABLE_ANNOTATIONS_SQL,
    "annotations_on_deleted_frames": ANNOTATIONS_ON_DELETED_FRAMES_SQL,
    "shapes_outside_segment": SHAPES_OUTSIDE_SEGMENT_SQL,
    "repeated_shapes": REPEATED_SHAPES_SQL,
    "conflicting_keyframes": CONFLICTING_KEYFRAMES_SQL,
    "unknown_stage_values": UNKNOWN_STAGE_VALUES_SQL,
    "keyframes_by_frame": KEYFRAMES_BY_FRAME_SQL,
    "keyframes_off_live_frames": KEYFRAMES_OFF_LIVE_FRAMES_SQL,
    "job_segment_id_mismatch": JOB_SEGMENT_ID_MISMATCH_SQL,
    "daily_job_updates": DAILY_JOB_UPDATES_SQL,
    "stream_job_updates_daily": STREAM_JOB_UPDATES_DAILY_SQL,
    "stream_accepted_export": STREAM_ACCEPTED_EXPORT_SQL,
    "stream_accepted_dataset": STREAM_ACCEPTED_DATASET_SQL,
    "stream_keyframe_fill": FILL_TRACKS_SQL,
    "tracks_entering_segment": TRACKS_ENTERING_SEGMENT_SQL,
    "track_spans": TRACK_SPANS_SQL,
    "track_length_stats": TRACK_LENGTH_STATS_SQL,
    "track_changes": TRACK_CHANGES_SQL,
    "job_export_counts": JOB_EXPORT_COUNTS_SQL,
    "export_row_index": EXPORT_ROW_INDEX_SQL,
    "write_dated_csv": WRITE_DATED_CSV_SQL,
    "write_snapshot_csv": WRITE_SNAPSHOT_CSV_SQL,
    "register_export_tables": REGISTER_EXPORT_TABLES_SQL,
    "snapshot_source_tables": SNAPSHOT_SOURCE_TABLES_SQL,
    "malformed_deleted_frames": MALFORMED_DELETED_FRAMES_SQL,
}
