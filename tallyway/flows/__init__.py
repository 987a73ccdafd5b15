"""Hourly flows per site and direction: daily summaries, trends and faulty counters."""
