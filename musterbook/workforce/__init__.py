"""Workforce analytics: headcount, leavers, turnover and identity resolution."""
