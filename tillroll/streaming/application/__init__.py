"""The payment application: reads two raw feeds and writes sinks, totals and per-minute counts."""
