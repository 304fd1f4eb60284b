"""Alert rules and message rendering. This package does not send email."""
