"""Sources and sinks: landed responses, stored tables, configuration and the outbox."""
