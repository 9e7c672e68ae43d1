SELECT * FROM labelled_till_facts
