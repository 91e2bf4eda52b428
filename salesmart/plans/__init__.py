"""The marts' jobs as DataFrame plans: loads, reports, routines, audits, builds."""
