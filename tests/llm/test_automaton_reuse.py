"""The automaton kept by a process belongs to the test set at hand."""

from types import SimpleNamespace

from tickwise.llm import contamination


def test_a_new_test_set_at_the_same_address_gets_its_own_automaton():
    for n in range(20):
        shared = SimpleNamespace(value={f" word{n} ": ["item"]})
        automaton = contamination._automaton(shared)
        assert automaton is contamination._automaton(shared) and f" word{n} " in automaton
        del shared, automaton
