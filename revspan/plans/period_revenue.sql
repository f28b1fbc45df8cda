WITH ${standard_model},
${periods_side_by_side}
