"""Growing text feeds: lines cut anywhere, restarts, and files read in ranges."""

from __future__ import annotations

import io

from streamtally.sources.live_text import end_of_last_line, follow_text_feeds, lines_between, text_ranges
from streamtally.streaming import jobs
from streamtally.streaming.workspace import RunDirs

# Made-up feed text: empty lines, a carriage return, other line separators, and a last line without its end.
TEXT = "a b\n\n c\r\nd e\n\n日本\nunfinished".encode()


def test_ranges_give_every_line_once():
    end = end_of_last_line(io.BytesIO(TEXT), len(TEXT), step=3)
    whole = TEXT[:end].split(b"\n")[:-1]
    assert TEXT[end:] == b"unfinished"
    for size in (1, 2, 5, 1000):
        ranges = text_ranges({}, {"feed=x/f": end}, size)
        found = [(r.first_id + at - r.start, line) for r in ranges for at, line in lines_between(io.BytesIO(TEXT), r.start, r.end)]
        assert [line for _, line in found] == whole
        assert len({line_id for line_id, _ in found}) == len(whole)
    assert end_of_last_line(io.BytesIO(b"no end"), 6) == 0


def test_archive_follows_text_piece_by_piece_over_a_restart(spark, tmp_path):
    folder = tmp_path / "feeds" / "feed=made up"
    folder.mkdir(parents=True)
    run = RunDirs.create(spark, "live_text")
    for pieces in ([TEXT[:6], TEXT[6:9]], [TEXT[9:30], TEXT[30:] + b"\n"]):
        query = jobs.archive_live_feeds(follow_text_feeds(spark, str(tmp_path / "feeds")), run, "0 seconds")
        try:
            for piece in pieces:
                with open(folder / "log.txt", "ab") as file:
                    file.write(piece)
                query.processAllAvailable()
        finally:
            query.stop()
    rows = jobs.read_live_archive(spark, run).collect()
    assert [r.value for r in sorted(rows, key=lambda r: r.line_id)] == TEXT.decode().split("\n")
    assert len({r.line_id for r in rows}) == len(rows) and all(r.arrival_ts and r.feed == "made up" for r in rows)
