"""Source table readers and atomic writers, so that an interrupted job never publishes partial output."""
