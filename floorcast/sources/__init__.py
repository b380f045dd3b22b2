"""Landing tables written by the collector, and the jobs that parse raw fetches into typed rows."""
