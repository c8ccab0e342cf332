"""Jobs that write tables: snapshot loads and backfills, the star-schema
build, event-fact refreshes, archive replays and guardrail runs."""
