SELECT row_number() OVER (ORDER BY creation_date DESC NULLS LAST, question_id DESC)::INT AS sort_pos,
       * EXCLUDE (last_activity_date, owner_id)
FROM questions QUALIFY sort_pos <= 5
