"""Deployment settings of the named jobs: clocks, intervals, topics and groups.

Every operator takes these as parameters; the named jobs in this package
bind them to the deployment they were written for.
"""

from streamtally.functions.timeline import utc_micros

# Instant from which arrival batches and arrival windows are numbered (UTC).
ARRIVAL_ORIGIN = "2026-03-02 00:00:00"
ARRIVAL_ORIGIN_US = utc_micros(ARRIVAL_ORIGIN)

# Instant at which directory watches start; older files are ignored.
WATCH_START_US = ARRIVAL_ORIGIN_US

# Midpoint at which a stopped-and-resumed job is stopped (UTC).
RESUME_CUT_US = utc_micros("2026-03-02 01:30:00")

# Batch intervals, seconds.
SOCKET_BATCH_S = 2
SINK_BATCH_S = 5
SNAPSHOT_BATCH_S = 60
CUSTOM_SOURCE_BATCH_S = 2

# An hour of socket batches, and of minutes, for each trigger.
SOCKET_BATCHES_PER_TRIGGER = 3600 // SOCKET_BATCH_S
MINUTES_PER_TRIGGER = 60

# Arrival-time windows, (length, slide) in seconds.
SHORT_WINDOW = (4, 2)
LONG_WINDOW = (20, 10)

# Event-time windows, seconds, and the fixed UTC offset event lines are written at.
EVENT_WINDOW = (600, 300)
TUMBLING_WINDOW_S = 300
EVENT_UTC_OFFSET = "+08:00"
WATERMARK_DELAY_S = 600

# Topic archive: 5-second batches over a three-hour span.
ARCHIVE_BATCH_S = 5
ARCHIVE_SPAN_S = 3 * 3600
FIRST_ARCHIVE_BATCH = 0
# An hour of archive batches for each trigger.
ARCHIVE_BATCHES_PER_TRIGGER = 720
LAST_ARCHIVE_BATCH = ARCHIVE_SPAN_S // ARCHIVE_BATCH_S - 1

# Batches without a record after which a log partition counts as stalled: five minutes.
SILENT_BATCHES = 300 // ARCHIVE_BATCH_S

TEXT_TOPIC = "text-feed"
EVENT_TOPIC = "word-times"
SUBSCRIBED_TOPICS = ["text-feed", "word-times"]
WORDCOUNT_GROUP = "grp-wordcount"
SUPPLIED_GROUP = "grp-supplied"
NEW_GROUP = "grp-new"

PROFILE_TOPIC = "profile-compact"
SESSION_GAP_S = 300

# Moment to which the word-count group is rewound (UTC).
REWIND_TO_US = utc_micros("2026-03-02 01:30:00")

WORDCOUNT_DIR = "/landing/wordcount/"

PREVIEW_ROWS = 10
RISING_WORDS = 10
HEAVY_HITTER_SUPPORT = 0.001
HEAVY_HITTER_ERROR = 0.0005
