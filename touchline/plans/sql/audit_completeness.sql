SELECT match_id, rule_no, season FROM rule_checks WHERE stage_name = 'before' AND broken
