"""Inputs and raw outputs: fetch logs, landing, record parsing and HTTP fetching."""
