WITH plays AS ${first_deliveries} SELECT * FROM ${matched_rows}
