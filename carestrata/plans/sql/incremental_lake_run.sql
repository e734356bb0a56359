-- Taking the files in a few at a time gives the mart of one run over all lines that were new.
WITH export_lines AS $first_deliveries FROM $end_to_end_quarantine_run
