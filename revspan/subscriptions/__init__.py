"""Subscription contracts: monthly billing schedules, billing reconciliation and renewals."""
